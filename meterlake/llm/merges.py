"""Apply byte-pair encoding (BPE) merges to words represented as token ids."""

import heapq

import numpy as np

SHORT_WORD = 48
GAP = -1

_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """BPE merges in rank order, each given as ``(left_id, right_id, merged_id)``."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_merge = len(merges)
        left_ids, right_ids, self._results = np.array(
            [*merges, (GAP, GAP, GAP)], np.int32
        ).T.copy()
        self._keys = self._pair_keys(left_ids, right_ids)

        # Open-addressing hash table of ranks. The load factor is low, so most lookups need only one probe.
        self._slot_bits = len(merges).bit_length() + 3
        self._slots = np.full(
            (1 << self._slot_bits) + len(merges), self._no_merge, np.int32
        )
        first_slots = self._first_slots(self._keys).tolist()
        for rank in self._ranks.values():
            slot = first_slots[rank]
            while self._slots[slot] != self._no_merge:
                slot += 1
            self._slots[slot] = rank

    def merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges to each word in ``ids``, writing its tokens at its start offset and padding with ``GAP``."""
        merged = np.full(len(ids), GAP, np.int32)
        is_short = lengths <= SHORT_WORD
        self._merge_by_rank_array(ids, starts[is_short], lengths[is_short], merged)
        for start, length in zip(
            starts[~is_short].tolist(), lengths[~is_short].tolist()
        ):
            tokens = self._merge_by_heap(ids[start : start + length].tolist())
            merged[start : start + len(tokens)] = tokens
        return merged

    def _merge_by_rank_array(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ):
        """Apply merges to short words, vectorised with one word per row, and write the results to ``out``.

        Each row of ``tokens`` holds a word's current tokens, and the same row of ``ranks`` holds the
        merge rank of each adjacent pair. Each iteration merges the leftmost lowest-rank pair and
        recomputes the two neighbouring ranks. The rows are then one token shorter, and words of that
        length are added to the batch, so the arrays stay contiguous and need no padding.
        """
        max_length = lengths.max(initial=1)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        offsets = np.empty(0, np.int64)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_tokens = ids[new_offsets[:, None] + columns]
            tokens = np.concatenate([tokens, new_tokens])
            offsets = np.concatenate([offsets, new_offsets])
            ranks = np.concatenate(
                [ranks, self._rank_of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            if width == 1:
                out[offsets] = tokens[:, 0]
                break

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            active = min_ranks != self._no_merge
            out[offsets[~active, None] + columns] = tokens[~active]

            keep_mask = (columns != merge_pos[:, None]) & active[:, None]
            merge_pos = merge_pos[active]
            offsets = offsets[active]
            merged_ids = self._results[min_ranks[active]]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = merged_ids

            rows = np.flatnonzero(merge_pos > 0)
            ranks[rows, merge_pos[rows] - 1] = self._rank_of(
                tokens[rows, merge_pos[rows] - 1], merged_ids[rows]
            )
            rows = np.flatnonzero(merge_pos < width - 2)
            ranks[rows, merge_pos[rows]] = self._rank_of(
                merged_ids[rows], tokens[rows, merge_pos[rows] + 1]
            )

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        """Apply merges to a long word using a min-heap, as scanning for the lowest rank would take quadratic time."""
        tokens = [GAP, *word, GAP]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (self._ranks[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in self._ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._ranks.get((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = int(self._results[rank]), GAP
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (pair := (tokens[left], tokens[next_pos[left]])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair], left))
        return [token for token in tokens if token != GAP]

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left_ids, right_ids).ravel()
        slots = self._first_slots(keys)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (ranks != self._no_merge) & (self._keys.take(ranks) != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._no_merge)
                & (self._keys[probed_ranks] != keys[collisions])
            ]
        return ranks.reshape(left_ids.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * _SLOT_MULTIPLIER) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    @staticmethod
    def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (left_ids.astype(np.int64) << 32) | right_ids
