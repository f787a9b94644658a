"""Vectorised tokenisation of text batches into NumPy arrays of byte offsets and 64-bit word hashes."""

import string
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def make_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


WHITESPACE = make_translation_table(string.whitespace.encode(), lower=False)
WHITESPACE_LOWER = make_translation_table(string.whitespace.encode(), lower=True)
ALPHANUMERIC = make_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)


class Words:
    """The flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        raw, offsets = text_bytes(pc.binary_join_element_wise(empty, texts, space))
        self.data = raw.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = offsets[:-1] + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Vectorised over 8-byte chunks; rare long words are hashed individually."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._load(self.starts, lengths)
            + lengths.view(np.uint64) * np.uint64(_MULTIPLIER)
        )
        pending = np.flatnonzero(lengths > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._load(self.starts[pending] + pos, lengths[pending] - pos)
            )
            pending = pending[lengths[pending] > pos + 8]
        for idx in pending.tolist():
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def heads(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` bytes (at most eight) of each word into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def joined(self, start: int, end: int) -> bytes:
        """Join the words from ``start`` to ``end`` (exclusive) with single spaces."""
        return (
            b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())
            if end > start
            else b""
        )

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class HashIndex:
    """An immutable set of hashes, optimised for bulk lookups with a low hit rate."""

    _FILTER_SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    @cached_property
    def _filter(self) -> np.ndarray:
        mask = np.zeros(1 << 20, bool)
        mask[self._sorted >> self._FILTER_SHIFT] = True
        return mask

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``values`` and in the original hash array."""
        candidates = np.flatnonzero(
            self._filter[(values >> self._FILTER_SHIFT).view(np.int64)]
        )
        slots = np.searchsorted(self._sorted, values[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[slots] == values[candidates]
        return candidates[is_match], self._order[slots[is_match]]


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash words with the same function as ``Words.hashes``."""
    return Words(pa.array(list(words), pa.string()), WHITESPACE).hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array with values delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams may cross text boundaries."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    ngrams = hashes.copy()
    for offset in range(1, n):
        ngrams *= np.uint64(_MULTIPLIER)
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column, including the first row."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
