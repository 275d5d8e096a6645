"""Skew-aware exact deduplication that avoids shuffling the most duplicated texts.

Misra-Gries summaries find candidate heavy hitters among the digests. A second pass counts those
exactly and picks the row to keep for each. The result is broadcast, so their duplicates are
resolved map-side. All other digests are rare enough for a regular shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecellar.llm.rows import (
    ASCII_WHITESPACE,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from scorecellar.runtime import pin, pin_with_metrics, ship_package

# Limits the broadcast size. No shuffled digest accounts for more than 1 / MAX_COUNTERS of all rows.
MAX_COUNTERS = 20_000


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 after collapsing ASCII whitespace. Null is treated as empty."""
    # The pattern skips single spaces, which avoids most of the replacements.
    normalized = F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"[{ASCII_WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return F.unhex(F.sha2(normalized, 256))


def exact_copies(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Texts are duplicates if they have the same :func:`text_digest`. Exactly one row per group is
    kept, the one with the smallest id, even if that row is repeated. A null id is kept only if its
    group has no non-null id.
    """
    digests, heavy_hitters = _split_off_heavy_hitters(docs, counters)
    digest_window = Window.partitionBy("digest")
    frequent_rows = digests.join(F.broadcast(heavy_hitters), "digest")
    rare_rows = digests.join(
        F.broadcast(heavy_hitters), "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.min("own").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_rows.unionByName(rare_rows).select(
        "own.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("own.serial") == F.col("winner.serial")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the rows that :func:`exact_copies` marks as kept, unchanged."""
    _, heavy_hitters = _split_off_heavy_hitters(docs, counters)
    joined = pack_rows(docs, digest=text_digest("text")).join(
        F.broadcast(heavy_hitters), "digest", "left"
    )
    is_candidate = F.isnull("winner") | F.col("row.doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    return unpack_rows(
        deduplicate_by_key(joined.where(is_candidate).select("row", "digest"), "digest")
    )


def find_heavy_hitter_candidates(keys: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` values of the bigint ``key``, including every heavy hitter.

    A heavy hitter is a value that occurs in more than ``1 / (counters + 1)`` of the rows.
    """
    ship_package(keys.sparkSession)
    summaries = keys.mapInArrow(
        partial(_misra_gries, counters=counters), "key long, count long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.desc("count"), "key").limit(counters).select("key")


def _split_off_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return all row digests, plus the row to keep and exact group size of each heavy hitter."""
    row_id = F.monotonically_increasing_id().alias("serial")
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row_id).alias(
        "own"
    )
    hashed_docs = docs.select(sort_key, text_digest("text").alias("digest"))
    digests, metrics = pin_with_metrics(hashed_docs, rows=F.count("*"))

    keyed_digests = digests.withColumn("key", F.xxhash64("digest"))
    candidates = find_heavy_hitter_candidates(keyed_digests.select("key"), counters)
    heavy_hitters = (
        keyed_digests.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("own").alias("winner"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > max(1, metrics["rows"] / (counters + 1)))
    )
    return digests, pin(heavy_hitters)


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Merge each batch into the counts, then decrement all until at most ``counters`` remain."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        weights = np.concatenate([counts, np.ones(batch.num_rows)])
        keys, inverse = np.unique(
            np.concatenate([keys, batch["key"]]), return_inverse=True
        )
        counts = np.bincount(inverse, weights).astype(np.int64)
        if len(keys) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            keys = keys[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch([keys, counts], names=["key", "count"])
