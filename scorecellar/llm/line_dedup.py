"""Line-level deduplication across documents, using a sharded minimal perfect hash.

Counting shuffles only 128-bit line hashes. The counts are packed into shards at about 12.6 bytes
per line, and each document's lines are then looked up in those shards.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with
leading and trailing ASCII whitespace stripped and A to Z lowercased. Empty keys are never counted
or dropped. A key is counted once per row that contains it, so duplicate rows count separately.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from scorecellar.llm.arrays import offsets, parent_indices
from scorecellar.llm.chunks import to_utf8_bytes, flat_map_texts, make_text_udf
from scorecellar.llm.perfect_hash import CountTable
from scorecellar.llm.rows import pack_rows, row_key, unpack_rows
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import observe_metrics, pin_with_metrics

LINES_PER_SHARD = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20
PROBES_PER_TASK = 1_000_000

_SHARD = "shard int, probes long, " + ", ".join(
    f"{name} binary" for name in CountTable.DTYPES
)
_CLEANED = "text binary, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of line document frequencies. ``shards`` has one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    size_bytes: int
    unindexed_probes: int
    min_documents: int
    counts: DataFrame
    lines_per_shard: int

    def tier(self, min_documents: int) -> "LineIndex":
        """Return an index of only the lines in at least ``min_documents``, without rescanning text."""
        if min_documents <= self.min_documents:
            return self
        metrics = observe_metrics(self.counts, **_line_count_aggregates(min_documents))
        return _build_index_from_counts(
            self.counts, metrics, min_documents, self.lines_per_shard
        )


def build_line_index(
    docs: DataFrame, min_documents: int = 2, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Count the lines of all documents, and index those found in at least ``min_documents``.

    Most lines occur once. By default these are not stored, and their fingerprints match no slot.
    """
    keys = flat_map_texts(
        docs.select("text"), _extract_count_keys, "high long, low long"
    )
    counts, metrics = pin_with_metrics(
        keys.groupBy("high", "low").count(), **_line_count_aggregates(min_documents)
    )
    return _build_index_from_counts(counts, metrics, min_documents, lines_per_shard)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every line whose key is in at least ``min_documents`` documents.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. A null text becomes empty, as does
    one whose lines are all dropped. ``index`` may come from another corpus; by default it is built
    from ``docs``.

    An index of up to ``max_broadcast_bytes`` is broadcast, so no text is shuffled. A larger index
    is first pruned to the lines that will be dropped. If it is still too large, it stays
    distributed and line hashes are shuffled to its shards. The result is the same in each case.
    """
    index = index or build_line_index(docs, min(2, min_documents))
    if min_documents < max(1, index.min_documents):
        raise ValueError(
            f"min_documents must be at least {max(1, index.min_documents)}"
        )
    spark = docs.sparkSession
    if index.size_bytes > max_broadcast_bytes:
        index = index.tier(min_documents)
    if index.size_bytes <= max_broadcast_bytes:
        tables = {
            s["shard"]: CountTable.from_bytes(s)
            for s in index.shards.toArrow().to_pylist()
        }
        broadcast_tables = spark.sparkContext.broadcast(tables)
        clean_chunk = partial(
            _probe_and_remove_lines, broadcast_tables, index.n_shards, min_documents
        )
        cleaned = pack_rows(
            docs, cleaned=make_text_udf(spark, clean_chunk, _CLEANED)("text")
        )
    else:
        repeated_lines = _probe_partitioned_index(docs, index, min_documents)
        marked = pack_rows(docs, row_key=row_key()).join(
            repeated_lines, "row_key", "left"
        )
        clean_udf = make_text_udf(spark, _remove_marked_lines, _CLEANED)
        cleaned = marked.withColumn("cleaned", clean_udf("row.text", "repeated"))
    result = F.col("cleaned")
    return unpack_rows(
        cleaned,
        text=result.text.cast("string"),
        n_lines=result.n_lines,
        n_dropped=result.n_dropped,
    )


def _line_count_aggregates(min_documents: int) -> dict[str, Column]:
    """Return aggregates for the ``indexed`` line count and the total probes for all ``others``."""
    is_indexed = F.col("count") >= min_documents
    unindexed_probes = F.coalesce(F.sum(F.when(~is_indexed, F.col("count"))), F.lit(0))
    return {"indexed": F.count_if(is_indexed), "others": unindexed_probes}


def _build_index_from_counts(
    counts: DataFrame,
    count_metrics: dict[str, int],
    min_documents: int,
    lines_per_shard: int,
) -> LineIndex:
    n_shards = max(1, math.ceil(count_metrics["indexed"] / lines_per_shard))
    shard_id = F.pmod("high", F.lit(n_shards)).cast("int")
    sharded_counts = counts.where(F.col("count") >= min_documents).withColumn(
        "shard", shard_id
    )
    size_bytes = F.coalesce(
        F.sum(sum(F.octet_length(name) for name in CountTable.DTYPES)), F.lit(0)
    )
    shards, shard_metrics = pin_with_metrics(
        sharded_counts.groupBy("shard").applyInArrow(_build_shard_table, _SHARD),
        size=size_bytes,
    )
    return LineIndex(
        shards,
        n_shards,
        shard_metrics["size"],
        count_metrics["others"],
        min_documents,
        counts,
        lines_per_shard,
    )


class _HashedLines:
    """The lines of a chunk of texts, with the high and low 64 bits of each line's key hash."""

    def __init__(self, texts: pa.Array):
        self.of_text = [text.split(b"\n") for text in to_utf8_bytes(texts)]
        self.counts = np.array([len(lines) for lines in self.of_text])
        keys = [line.strip().lower() for lines in self.of_text for line in lines]
        hash_halves = np.frombuffer(
            b"".join(map(xxh3_128_digest, keys)), "<i8"
        ).reshape(-1, 2)
        self.high, self.low = hash_halves.T.copy()
        self.has_key = np.fromiter(map(bool, keys), bool)

    def distinct_keys(self) -> pa.Table:
        """Return the hashes of each text's distinct non-empty keys. ``owner`` is the text index."""
        keys = pa.table(
            {"owner": parent_indices(self.counts), "high": self.high, "low": self.low}
        )
        grouped = keys.filter(self.has_key).group_by(
            keys.column_names, use_threads=False
        )
        return grouped.aggregate([])

    def without(self, drop_mask: np.ndarray) -> list:
        """Remove the lines flagged in ``drop_mask`` and return the ``_CLEANED`` columns."""
        bounds = offsets(self.counts)
        keep_mask = (~drop_mask).tolist()
        texts = [
            b"\n".join(compress(lines, keep_mask[start:end]))
            for lines, (start, end) in zip(self.of_text, pairwise(bounds))
        ]
        return [
            texts,
            self.counts,
            np.add.reduceat(drop_mask, bounds[:-1], dtype=np.int64),
        ]


def _extract_count_keys(chunk: pa.RecordBatch) -> list[np.ndarray]:
    keys = _HashedLines(chunk["text"]).distinct_keys()
    return [keys["high"].to_numpy(), keys["low"].to_numpy()]


def _extract_probe_keys(chunk: pa.RecordBatch) -> list:
    keys = _HashedLines(chunk["text"]).distinct_keys()
    text_indices, high, low = (
        keys[name].to_numpy() for name in ("owner", "high", "low")
    )
    return [chunk["row_key"].take(text_indices), high, low]


def _get_hash_halves(keys: pa.Table) -> list[np.ndarray]:
    return [keys[name].to_numpy().view(np.uint64) for name in ("high", "low")]


def _build_shard_table(counted: pa.Table) -> pa.Table:
    counts = counted["count"].to_numpy()
    arrays = CountTable.build(*_get_hash_halves(counted), counts).to_bytes()
    return pa.Table.from_pylist(
        [{"shard": counted["shard"][0], "probes": counts.sum(), **arrays}]
    )


def _probe_and_remove_lines(
    tables: Broadcast, n_shards: int, min_documents: int, texts: pa.Array
) -> list:
    lines = _HashedLines(texts)
    shard_ids = lines.high % n_shards
    is_repeated = np.zeros(len(lines.high), bool)
    high = lines.high.view(np.uint64)
    low = lines.low.view(np.uint64)
    for shard_id, table in tables.value.items():
        in_shard = shard_ids == shard_id
        is_repeated[in_shard] = (
            table.lookup(high[in_shard], low[in_shard]) >= min_documents
        )
    return lines.without(is_repeated)


def _remove_marked_lines(texts: pa.Array, repeated: pa.Array) -> list:
    lines = _HashedLines(texts)
    return lines.without(np.isin(lines.low, repeated.flatten().to_numpy()))


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the fingerprints of each document's ``repeated`` lines, keyed by ``row_key``.

    Each shard is replicated in proportion to its probe count and the probes are salted across the
    replicas, so very frequent lines do not cause skew.
    """

    def probe_shard(keys: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountTable.from_bytes(shard.to_pylist()[0]).lookup(
            *_get_hash_halves(keys)
        )
        return keys.select(["row_key", "low"]).filter(counts >= min_documents)

    expected_probes = F.col("probes") + index.unindexed_probes / index.n_shards
    shards = index.shards.withColumn(
        "copies", F.ceil(expected_probes / PROBES_PER_TASK)
    )
    replicas = shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )

    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    keys = flat_map_texts(
        keyed_docs, _extract_probe_keys, "row_key string, high long, low long"
    )
    keys = keys.withColumn("shard", F.pmod("high", F.lit(index.n_shards)).cast("int"))
    keys = Lookup.of(shards.select("shard", "copies"), "shard").join(keys, "inner")
    keys = keys.withColumn("copy", F.pmod(F.xxhash64("row_key"), "copies")).drop(
        "copies"
    )
    cogrouped = keys.groupBy("shard", "copy").cogroup(replicas.groupBy("shard", "copy"))
    matches = cogrouped.applyInArrow(probe_shard, "row_key string, low long")
    return matches.groupBy("row_key").agg(F.collect_set("low").alias("repeated"))
