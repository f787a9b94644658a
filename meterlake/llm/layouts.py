"""Cluster a host's page layouts into moderately sized wrappers that together cover every layout.

A page's layout is its set of tag paths. It depends only on the page, so pages with the same layout
end up in the same wrapper regardless of partitioning.
"""

from collections.abc import Iterable, Iterator

from meterlake.llm.wrappers import Term, generalise, tag_paths

_MAX_OPEN_WRAPPERS = 256
_MAX_GROWTH = 1.25


class Family:
    """A cluster of layouts and the wrapper that covers all of their pages."""

    def __init__(self, wrapper: Term, layouts: list[int]):
        self.wrapper = wrapper
        self.layouts = layouts
        self.paths = tag_paths(wrapper)
        self._largest_part = wrapper.size

    def likeness(self, other: "Family") -> float:
        """Return the containment similarity: the fraction of tag paths in ``other`` that this family shares."""
        return len(self.paths & other.paths) / len(other.paths)

    def take_in(self, other: "Family", max_terms: int) -> bool:
        """Try to merge ``other`` into this family and return whether it succeeded.

        The merged wrapper must fit within either ``max_terms`` or ``_MAX_GROWTH`` times its largest input.
        """
        merged = generalise(self.wrapper, other.wrapper)
        max_input_size = max(self._largest_part, other.wrapper.size)
        if merged.size > max(max_terms, _MAX_GROWTH * max_input_size):
            return False
        self.wrapper, self._largest_part = merged, max_input_size
        self.layouts += other.layouts
        self.paths |= other.paths
        return True


def layout_hash(page: Term) -> int:
    return sum(tag_paths(page)) % (1 << 63)


def merge_similar_families(
    families: Iterable[Family], max_terms: int, min_similarity: float = 0.0
) -> Iterator[Family]:
    """Merge each family into the most similar earlier one, unless similarity is too low or the result too large.

    To bound memory, the least recently used family is evicted and yielded once more than
    ``_MAX_OPEN_WRAPPERS`` are open.
    """
    open_families = []
    for family in families:
        best_match = max(
            reversed(open_families),
            key=lambda candidate: candidate.likeness(family),
            default=None,
        )
        if (
            best_match
            and best_match.likeness(family) >= min_similarity
            and best_match.take_in(family, max_terms)
        ):
            open_families.remove(best_match)
            open_families.append(best_match)
        else:
            open_families.append(Family(family.wrapper, family.layouts))
        if len(open_families) > _MAX_OPEN_WRAPPERS:
            yield open_families.pop(0)
    yield from open_families
