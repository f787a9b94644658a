import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.errors import MeterlakeError
from meterlake.llm import bpe, merges, queries
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    requires_tokenizer_dir,
)

pytestmark = requires_tokenizer_dir

EDGE_CASE_FRAGMENTS = [
    *"aZé×÷ßŁЖ \n\t'.,<|>1\xa0 ́\x85\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
    "\n\n",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = bpe.vocabulary_path(request.param)
    return bpe.Codec(Path(path).read_text()), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_codec_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_codec_matches_reference_on_common_unicode_scripts(both):
    assert_tokenizers_match(
        both,
        [f"{char} a{char} {char}b\n{char}." for char in map(chr, range(0x2100))]
        + EDGE_CASE_TEXTS[1:],
    )


def test_rank_array_and_heap_produce_same_merges(monkeypatch):
    rng = random.Random(1)
    merge_table = merges.MergeTable(
        [(0, 0, 3), (1, 2, 4), (3, 3, 5), (3, 0, 6), (4, 4, 7), (0, 4, 8), (2, 1, 9)]
    )
    lengths = np.array([rng.randint(1, 40) for _ in range(300)])
    words = (
        np.array(rng.choices([0, 0, 1, 2], k=lengths.sum()), np.int32),
        np.cumsum(lengths) - lengths,
        lengths,
    )
    rank_array_result = merge_table.merge(*words)
    monkeypatch.setattr(merges, "SHORT_WORD", 0)
    assert merge_table.merge(*words).tolist() == rank_array_result.tolist()


def test_token_round_trip_digests_match_reference(spark, corpus):
    reference = Tokenizer.from_file(bpe.vocabulary_path(queries.VOCABULARY))
    actual = collect_by_doc_id(
        queries.token_round_trip(spark, corpus.folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc_id, text in corpus.texts.items():
        token_ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(token_ids, skip_special_tokens=False)
        assert actual[doc_id] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(decoded),
        )


def test_byte_level_round_trip_is_lossless(spark):
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    decoded = collect_by_doc_id(
        bpe.decode(bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS), path), path),
        "decoded",
    )
    assert decoded == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decode_skips_null_and_unknown_token_ids(spark):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -5, 10**6, 65])], "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(
        bpe.decode(tokens_df, bpe.vocabulary_path("byte_bpe_50k.json")), "decoded"
    ) == {0: "", 1: "ab"}


def test_codec_rejects_unsupported_vocabulary():
    spec = json.loads(Path(bpe.vocabulary_path("byte_bpe_50k.json")).read_text())
    with pytest.raises(MeterlakeError, match="byte-level"):
        bpe.Codec(json.dumps(spec | {"normalizer": {"type": "NFKD"}}))
