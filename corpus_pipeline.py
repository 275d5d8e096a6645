"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
Null and empty texts have no language, so the first stage drops them; every later stage also
accepts them, and handles them as documented by its operator. Extra columns are passed through.
"""

import argparse
import warnings
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.llm.decontamination import drop_contaminated
from scorecellar.llm.language_id import fit_language_model
from scorecellar.llm.mixing import (
    plan_mixture,
    round_robin_weights,
    compute_word_counts,
)
from scorecellar.llm.queries import SHARD_DIMENSIONS, SHARDS, SOURCE_WEIGHTS
from scorecellar.llm.sharding import assign_shards, stored_bytes, write_shards
from scorecellar.llm.simhash import drop_near_duplicates
from scorecellar.llm.tables import read_benchmark, read_documents
from scorecellar.runtime import scratch, union_all
from scorecellar.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as a language labelled in ``lang``.

    If ``lang`` is entirely null, there are no training labels: the stage warns, and drops only
    texts that contain no letters.
    """
    if "lang" not in docs.columns:
        raise ValueError(
            "the documents need a column lang, which may be null for most of them"
        )
    model = fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a lang, so none is dropped for its language", stacklevel=2
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return model.keep_identified(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return plan_mixture(
        compute_word_counts(docs), round_robin_weights(SOURCE_WEIGHTS)
    ).take(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot`` within it, spreading duplicates apart."""
    return assign_shards(
        docs, SHARD_DIMENSIONS, shards=SHARDS, size=stored_bytes("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, or raises
    ``ValueError`` if the input files have changed. A stage's intermediate tables are deleted as
    soon as its result is written.
    """
    store = Store.open(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    if output_dir:
        fingerprint_df = _compute_input_fingerprint(docs, read_benchmark(spark, sf_dir))
        if (
            store.once("inputs", lambda: fingerprint_df).first()
            != fingerprint_df.first()
        ):
            raise ValueError(
                f"{output_dir} holds results for other input; give a new folder"
            )
    for name, stage in STAGES:
        with scratch(spark):
            docs = store.once(name, partial(stage, spark, docs, sf_dir))
    return docs


def _compute_input_fingerprint(*tables: DataFrame) -> DataFrame:
    """Return a single-row hash of the input files' names, sizes and modification times."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    file_hash = F.xxhash64(*metadata_cols).alias("file")
    file_hashes_df = union_all(table.select(file_hash) for table in tables).distinct()
    return file_hashes_df.agg(F.bit_xor("file").alias("fingerprint"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="reuse it to resume a stopped run"
    )
    parser.add_argument(
        "--shards", help="new folder that gets a subfolder for each shard"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("scorecellar corpus").getOrCreate()
    sharded_df = run(spark, args.tables, args.output)
    if args.shards:
        write_shards(sharded_df, args.shards)
    print("documents", read_documents(spark, args.tables).count())
    for name, _ in STAGES:
        print(name, Store(spark, args.output).read(name).count())


if __name__ == "__main__":
    main()
