"""Synthetic test documents. All text and credentials are fake."""

import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

requires_tokenizer_dir = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SYLLABLES = "ka lo mi ren tu sa vel dor an is qu pe zo nu är bé".split()
COMMON_WORDS = "the of and to a in is that".split()
SYNTHETIC_TOXIC_WORDS = [
    f"grubnak{suffix}" for suffix in ("", "er", "ish", "ling", "ot")
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
).append(pa.field("n_chars", pa.int64()))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  words",
    "\0 nul \x1c \x85 \xa0   wide　spaces  ",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ é ﬁn ẞ K ſ 日本語 😀 ×÷ Привет, мир",
    "it's we'll THEY'RE 12345 3.14 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> a\n\nb \n c\nÉ é. ÷. ×,",
    "x" * 30_000,
    "ab " * 3000,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate lines of random pseudo-words, with stop words making up about a third of the text."""
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 30 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def inject_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    toxic_terms = rng.choice(
        [SYNTHETIC_TOXIC_WORDS, ["you idiot", "m0ron", "stupid", "loser"]]
    )
    for _ in range(len(words) // 25 + 2):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
    return " ".join(words)


def make_low_quality_text(rng: random.Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            " ".join(word for word in words[:9] for _ in range(12)),
        ]
    )


def make_document_table(texts: Mapping | Iterable, **columns: list) -> pa.Table:
    """Build a document table from an ID-to-text mapping, or from an iterable of texts with IDs starting at 0."""
    ids, texts = (
        (list(texts), list(texts.values()))
        if isinstance(texts, Mapping)
        else (None, list(texts))
    )
    defaults = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable, **columns: list
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``: scalars for one column, tuples for several."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row)[1:] for row in rows}


class SyntheticCorpus:
    """A directory of synthetic Parquet tables with a known ID range for each document category."""

    clean, toxic, poor, copies, leaks, secrets, odd = (
        range(0, 300),
        range(300, 380),
        range(380, 440),
        range(440, 460),
        range(460, 470),
        range(470, 474),
        range(474, 474 + len(EDGE_CASE_TEXTS)),
    )

    def __init__(self, data_dir: Path):
        rng = random.Random(11)

        def generate_document():
            return generate_text(rng, rng.randint(120, 260))

        items = [generate_text(rng, rng.randint(15, 60)) for _ in range(30)]
        texts = [generate_document() for _ in self.clean]
        texts += [inject_toxic_words(rng, generate_document()) for _ in self.toxic]
        texts += [make_low_quality_text(rng, generate_document()) for _ in self.poor]
        texts += [
            replace_random_words(rng, texts[doc_id % 7], doc_id % 2)
            for doc_id in self.copies
        ]
        texts += [
            f"{generate_document()} {items[doc_id % 30]} {generate_document()}"
            for doc_id in self.leaks
        ]
        texts += [
            f"{generate_document()} password=madeup{doc_id}\nReleased under the MIT License."
            for doc_id in self.secrets
        ]
        self.folder = str(data_dir)
        self.texts = dict(enumerate(texts + EDGE_CASE_TEXTS))

        labelled_ids = range(self.poor.stop)
        labels = {
            "doc_id": labelled_ids,
            "quality": [
                None if doc_id == 1 else int(doc_id not in self.poor)
                for doc_id in labelled_ids
            ],
            "toxic": [
                None if doc_id == 2 else int(doc_id in self.toxic)
                for doc_id in labelled_ids
            ],
        }
        tables = {
            "documents": make_document_table(self.texts),
            "labels": pa.table(labels),
            "benchmark": pa.table({"item_id": range(len(items)), "text": items}),
        }
        for name, table in tables.items():
            pq.write_table(table, data_dir / f"{name}.parquet")
