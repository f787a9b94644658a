"""Byte-pair encoding and decoding with a vocabulary file in the ``tokenizers`` JSON format.

Each slice of texts is split into chunks at word boundaries, and only distinct chunks are encoded.
Most chunks are a single plain word. The rest are split into words by the file's own normaliser and
pre-tokeniser. BPE merges are then applied to all words using the rank arrays in ``merges``.
"""

import json
import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, size
from tokenizers import Tokenizer

from meterlake.errors import MeterlakeError
from meterlake.llm.merges import GAP, MergeTable
from meterlake.llm.tasks import annotate
from meterlake.llm.words import to_binary_array, counts_to_offsets, text_bytes
from meterlake.operators.joins import MAX_BROADCAST_BYTES
from meterlake.sources.files import Location

# Larger slices contain more repeated words, so they gain more from deduplication.
_SLICE_BYTES = 3 << 20

# Latin and Cyrillic letters that are already normalised and lowercase to a single character.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įЀ-џ]+$"
_SPLIT_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

# This byte never occurs in valid UTF-8, so it can safely mark a word as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MeterlakeError(
            "Name the folder of vocabulary files, or set TOKENIZER_DIR"
        )
    return f"{folder.rstrip('/')}/{name}"


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    No special tokens are added, but any already in the text are mapped to their ids. No truncation
    or padding is applied. Merges of equal rank are applied left to right.
    """
    definition = _broadcast_definition(docs.sparkSession, path)

    def encode_batch(texts):
        return {"token_ids": _get_codec(definition.value).encode(texts)}

    return _with_token_count(
        annotate(docs, encode_batch, "token_ids array<int>", slice_bytes=_SLICE_BYTES)
    )


def decode(df: DataFrame, path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, skipping null and unknown ids and treating a null list as empty."""
    definition = _broadcast_definition(df.sparkSession, path)
    ids = coalesce(col("token_ids").cast("array<int>"), array().cast("array<int>"))
    return annotate(
        df,
        lambda batch: {"decoded": _get_codec(definition.value).decode(batch)},
        "decoded string",
        ids,
    )


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode in one pass, to avoid sending the ids back to the Python workers."""
    definition = _broadcast_definition(docs.sparkSession, path)

    def encode_and_decode(texts):
        codec = _get_codec(definition.value)
        ids = codec.encode(texts)
        return {"token_ids": ids, "decoded": codec.decode(ids)}

    schema = "token_ids array<int>, decoded string"
    return _with_token_count(
        annotate(docs, encode_and_decode, schema, slice_bytes=_SLICE_BYTES)
    )


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from a single vocabulary."""

    def __init__(self, definition: str):
        spec = _validate_spec(json.loads(definition))
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        symbols = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES]), key=_token_to_bytes
        )
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._last_ids = np.array(
            [vocab[symbol + (model["end_of_word_suffix"] or "")] for symbol in symbols],
            np.int32,
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_ids = {
            _SPECIAL_TOKEN_MARKER + token.encode(): token_id
            for token, token_id in special_tokens.items()
        }
        self._splitter = _WordSplitter(spec, list(special_tokens))

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = dict(
            zip(
                vocab.values(),
                map(_token_to_bytes if self._restores_bytes else str.encode, vocab),
            )
        )
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        chunk_offsets = self._splitter.chunk_cuts(data, offsets)
        chunks = (
            to_binary_array(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        words, word_offsets, group_indices = self._splitter.words_of(chunks.dictionary)
        ids, id_offsets = self._encode_words(words)
        ids_by_chunk = to_binary_array(ids, 4 * id_offsets[word_offsets])
        packed, byte_offsets = text_bytes(
            ids_by_chunk.take(group_indices[chunks.indices.to_numpy()])
        )
        return pa.ListArray.from_arrays(
            byte_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
            packed.view(np.int32),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = (
            id_lists.flatten()
            .fill_null(-1)
            .to_numpy()
            .clip(-1, len(self._spellings) - 1)
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        unknown_positions = np.flatnonzero(~self._is_known.take(ids))
        if len(unknown_positions):
            ids = np.delete(ids, unknown_positions)
            offsets = offsets - np.searchsorted(unknown_positions, offsets)
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each word's offset into it."""
        data, offsets = text_bytes(words)
        starts, ends = offsets[:-1], offsets[1:]
        byte_ids = self._inner_ids.take(data)
        byte_ids[ends - 1] = self._last_ids[data[ends - 1]]
        is_special = data[starts] == _SPECIAL_TOKEN_MARKER[0]
        merged = self._merges.merge(
            byte_ids, starts[~is_special], (ends - starts)[~is_special]
        )
        merged[starts[is_special]] = [
            self._special_ids[word] for word in words.filter(is_special).to_pylist()
        ]
        token_positions = np.flatnonzero(merged != GAP)
        return merged[token_positions], np.searchsorted(token_positions, offsets)


class _WordSplitter:
    """Splits text into the same words as the vocabulary's normaliser and pre-tokeniser."""

    def __init__(self, spec: dict, special_tokens: list[str]):
        spec_without_merges = {
            **spec,
            "added_tokens": [],
            "model": {**spec["model"], "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_merges))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._split = lru_cache(maxsize=50_000)(self._split_chunk)
        (probe,) = self._split_chunk(" A")
        self._keeps_space = probe.startswith(b" ")
        self._lowers = probe.islower()
        delimiters = set(string.punctuation) - set("".join(special_tokens))
        self._closer_flags = bytes(chr(byte) in delimiters for byte in range(256))

    def chunk_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the data can be split without breaking a word.

        Splits fall at the start of a whitespace run, after a single line break, between a letter
        and punctuation, and at text boundaries.
        """
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_newline = data == ord("\n")
        is_delimiter = np.frombuffer(data.tobytes().translate(self._closer_flags), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | is_newline[1:]) & (
            data[:-1] > ord(" ")
        )
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[
            after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
        ] = False
        accented = np.flatnonzero(data[:-1] == 0xC3)
        accented = accented[(data[accented + 1] | 0x20) != "÷".encode()[1]]
        is_letter[accented] = is_letter[accented + 1] = True
        is_boundary[1:-1] |= (is_boundary[:-2] & is_newline[:-1] & is_letter[1:]) | (
            is_letter[:-1] & is_delimiter[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def words_of(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return a flat array of words grouped by chunk, the group offsets, and each chunk's group index."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = plain if self._keeps_space else pc.ascii_ltrim(plain, " ")
        plain = pc.utf8_lower(plain) if self._lowers else plain
        split_chunks = [
            self._split(chunk) if len(chunk) < 64 else self._split_chunk(chunk)
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        word_lists = pa.array(split_chunks, pa.list_(pa.large_binary()))
        words = pa.concat_arrays([plain.view(pa.large_binary()), word_lists.flatten()])
        offsets = counts_to_offsets(
            np.concatenate(
                [np.ones(len(plain), int), word_lists.value_lengths().to_numpy()]
            )
        )
        return (
            words,
            offsets,
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1,
        )

    def _split_chunk(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenize(self._normalize(part))
                ]
        return words


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def _validate_spec(spec: dict) -> dict:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"] or {"normalizers": []}
    *split_steps, byte_level_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            step not in _NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        or any(
            step.get("pattern", {}).get("Regex") not in _SPLIT_PATTERNS
            for step in split_steps
        )
        or (byte_level_step.get("type"), byte_level_step.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not (split_steps or byte_level_step["use_regex"])
        or (spec["decoder"] or {}).get("type") not in (None, "ByteLevel")
    ):
        raise MeterlakeError(
            "Only byte-level BPE vocabularies that split into letters, digits and signs are supported"
        )
    return spec


def _broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    vocab_file = Location(
        spark, path if "://" in str(path) else f"file://{Path(path).resolve()}"
    )
    if vocab_file.size_bytes() > MAX_BROADCAST_BYTES:
        raise MeterlakeError(
            f"The vocabulary file {path} is too large to send to every executor"
        )
    definition = vocab_file.read_text()
    _validate_spec(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return a cached codec, which persists across tasks because Spark reuses its Python workers."""
    return Codec(definition)
