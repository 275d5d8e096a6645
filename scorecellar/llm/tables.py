"""Readers for corpus tables, stored as Parquet files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text`` of the benchmark items that training data must not contain."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
