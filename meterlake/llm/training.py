"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from meterlake.llm.tasks import whole_text


def is_held_out() -> Column:
    """Return a predicate matching the 20% of document ids held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by smallest id hash.

    Null ids and labels are ignored. Duplicate ids resolve to the maximum label and the
    minimum text. ``max_rows`` also bounds the size of the broadcast.
    """
    valid_labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", whole_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return (
        labelled_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
