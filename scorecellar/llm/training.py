"""Select training documents for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32(``doc_id`` as string) mod ``num_folds`` is ``fold``; null if no ID."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled IDs by hash and return their documents with a 0/1 ``label``.

    Null labels and null IDs are ignored. An ID with multiple labels gets the maximum. The sampled
    labels are bounded by ``max_rows``, so they are broadcast to avoid shuffling document text.
    """
    binary_labels_df = labels.select(
        "doc_id", (F.col(label).cast("int") > 0).cast("int").alias("label")
    )
    deduplicated_df = (
        binary_labels_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_df = deduplicated_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.join(F.broadcast(sampled_df), "doc_id")
