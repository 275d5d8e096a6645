"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

If two fingerprints are close in Hamming distance, at least one of their segments is closer still.
Fingerprints are therefore bucketed by the value of each segment. Every bucket probes the buckets
within a small Hamming radius, and the candidates are verified on the full fingerprint. There are no
false negatives.

Identical fingerprints are indexed once, skewed buckets are split into blocks across tasks, and each
task reduces its edges to one per fingerprint, so large groups never expand into all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorecellar.llm.arrays import (
    flatten_list_array,
    offsets,
    concat_ranges,
    batch_slices,
)
from scorecellar.llm.bloom import BloomFilter
from scorecellar.llm.chunks import to_utf8_bytes, make_text_udf
from scorecellar.llm.components import connected_components, local_connected_components
from scorecellar.llm.rows import deduplicate_by_key, pack_rows, row_key, unpack_rows
from scorecellar.operators.lookup import Lookup, estimate_table_bytes
from scorecellar.runtime import pin, pin_with_metrics, ship_package, union_all

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 256

_SHINGLE_BATCH_SIZE = 65_535
_COMPARISON_BATCH_SIZE = 1_000_000

# Above roughly this many fingerprints, the larger buckets of three segments cost more than the
# larger probe radius of two.
_TWO_SEGMENT_THRESHOLD = 2**29


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A fingerprint bit is set if
    it is set in the XXH64 hash of more than half of the shingles. A text shorter than a shingle is
    treated as one shingle. Null, empty and blank texts have fingerprint 0, which is matched like
    any other.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Duplicate input rows each produce an output row.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "own.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, the one with the smallest id.

    The lookup table holds only the keys of dropped or repeated rows. If it is too large to
    broadcast, a Bloom filter lets nearly all other rows bypass the join's shuffle. The filter's
    size is capped, so it becomes less selective once tens of millions of rows are dropped.
    """
    doc_key = F.col("own.row_key").alias("row_key")
    is_representative = F.col("leads")
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        doc_key, (doc_key == F.col("leader.row_key")).alias("leads")
    ).count()
    duplicate_keys = key_counts.where(~is_representative | (F.col("count") > 1))
    pinned_keys, metrics = pin_with_metrics(
        duplicate_keys,
        size=estimate_table_bytes(duplicate_keys),
        keys=F.count("*"),
        rows=F.sum("count"),
        repeated=F.count_if(is_representative),
    )
    duplicate_lookup = Lookup(pinned_keys, "row_key", metrics["size"]).counted_by(
        "count", metrics["rows"] or 0
    )
    candidates = pack_rows(docs, row_key=row_key())
    output_dfs = []
    if not duplicate_lookup.is_small:
        key_hash = F.xxhash64("row_key")
        bloom_filter = BloomFilter.of(
            pinned_keys.select(key_hash.alias("key")), "key", metrics["keys"]
        )
        candidates, unmatched = bloom_filter.divide(candidates, key_hash)
        output_dfs.append(unmatched)
    joined = duplicate_lookup.join(candidates)
    output_dfs.append(joined.where(is_representative.isNull()))
    if metrics["repeated"]:
        output_dfs.append(
            deduplicate_by_key(joined.where(is_representative), "row_key")
        )
    return unpack_rows(union_all(df.select("row") for df in output_dfs))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must contain each ``fingerprint`` once. ``segments`` (at least two) and
    ``block_size`` affect only performance.
    """
    ship_package(fingerprints.sparkSession)
    fingerprint = F.col("fingerprint")
    bucket = F.col("bucket")
    buckets, segment_masks = zip(*_segment_buckets_and_probes(segments, max_distance))
    entries = fingerprints.select(
        fingerprint, F.explode(F.array(*buckets)).alias("bucket")
    )

    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets = Lookup.of(block_counts.where(F.col("blocks") > 1), "bucket")
    blocks_in_bucket = F.coalesce("blocks", F.lit(1))
    index = pin(
        skewed_buckets.join(entries)
        .groupBy(
            bucket, F.pmod(F.xxhash64(fingerprint), blocks_in_bucket).alias("block")
        )
        .agg(
            F.collect_list(fingerprint).alias("members"),
            F.bit_and(fingerprint).alias("ones"),
            F.bitwise_not(F.bit_or(fingerprint)).alias("zeros"),
        )
    )

    # Only the higher bucket probes the lower one, so each pair of buckets is compared once.
    flip_masks = F.array(*segment_masks)[F.shiftright(bucket, 32).cast("int")]
    bucket_probes = (
        index.select(F.struct("*").alias("probe"), F.explode(flip_masks).alias("flips"))
        .select(
            "probe", F.col("probe.bucket").bitwiseXOR(F.col("flips")).alias("bucket")
        )
        .where(bucket <= F.col("probe.bucket"))
    )
    block_id = F.explode(F.sequence(F.lit(0), blocks_in_bucket - 1)).alias("block")
    probes = skewed_buckets.join(bucket_probes).select("probe", bucket, block_id)
    is_same_block = (bucket == F.col("probe.bucket")) & (
        F.col("block") == F.col("probe.block")
    )
    is_lower_block = (bucket < F.col("probe.bucket")) | (
        F.col("block") < F.col("probe.block")
    )
    probes = probes.where(
        is_lower_block | (is_same_block & (F.size("probe.members") > 1))
    )

    # Bits that differ for every pair across two blocks give a lower bound on the Hamming distance.
    differing_bits = F.expr("(probe.ones & zeros) | (probe.zeros & ones)")
    block_pairs = probes.join(index, ["bucket", "block"])
    candidates = block_pairs.where(F.bit_count(differing_bits) <= max_distance)
    pairs = candidates.select(F.col("probe.members").alias("probes"), "members")
    return pairs.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _segment_buckets_and_probes(
    n_segments: int, max_distance: int
) -> Iterator[tuple[Column, Column]]:
    """Yield each segment's bucket expression and the XOR masks that reach neighbouring buckets.

    ``radius + 1`` sums to ``max_distance + 1`` over the segments. By the pigeonhole principle, two
    fingerprints that exceed the radius in every segment are more than ``max_distance`` apart.
    """
    shift = 0
    for segment in range(min(n_segments, max_distance + 1)):
        width = len(range(segment, 64, n_segments))
        radius = len(range(segment, max_distance + 1, n_segments)) - 1
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**width - 1)
        bits = [1 << bit for bit in range(width)]
        flip_masks = [
            sum(subset) for k in range(radius + 1) for subset in combinations(bits, k)
        ]
        yield value + (segment << 32), F.lit(np.array(flip_masks, np.int64))
        shift += width


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs across candidate blocks and reduce matches to one edge per fingerprint."""
    for batch in batches:
        pair_counts = (
            flatten_list_array(batch["probes"])[1]
            * flatten_list_array(batch["members"])[1]
        )
        for row_slice in batch_slices(pair_counts, _COMPARISON_BATCH_SIZE):
            probes, probe_counts = flatten_list_array(batch["probes"][row_slice])
            members, member_counts = flatten_list_array(batch["members"][row_slice])
            pairs_per_probe = np.repeat(member_counts, probe_counts)
            a = np.repeat(probes, pairs_per_probe)
            b = members[
                concat_ranges(
                    np.repeat(offsets(member_counts)[:-1], probe_counts),
                    pairs_per_probe,
                )
            ]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(local_connected_components(a[is_match], b[is_match])),
                names=["a", "b"],
            )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``fingerprint`` and the representative of its group.

    ``own`` holds the document's id and row key, and ``leader`` holds the representative's.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )
    doc_ref = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", row_key().alias("row_key")
    )
    hashed_docs = pin(
        docs.select(
            doc_ref.alias("own"), simhash_udf("text").fingerprint.alias("fingerprint")
        )
    )
    fingerprints, metrics = pin_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("own").alias("first"), F.count("*").alias("rows")
        ),
        fingerprints=F.count("*"),
        rows=F.coalesce(F.sum("rows"), F.lit(0)),
    )
    segments = 3 if metrics["fingerprints"] < _TWO_SEGMENT_THRESHOLD else 2
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, segments)
    )

    # Singleton documents are their own representatives and need no lookup entry.
    labels = components.table.toDF("fingerprint", "component")
    labelled = fingerprints.join(labels, "fingerprint", "left")
    members = labelled.where(F.isnotnull("component") | (F.col("rows") > 1))
    members = pin(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    mapping = (
        Lookup.of(representatives, "component")
        .join(members)
        .select("fingerprint", "rows", "leader")
    )
    lookup = (
        Lookup.of(mapping, "fingerprint")
        .counted_by("rows", metrics["rows"])
        .select("leader")
    )
    return lookup.join(hashed_docs).withColumn("leader", F.coalesce("leader", "own"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    fingerprints = [
        _compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)
    ]
    return [np.frombuffer(b"".join(fingerprints), "<i8")]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash fingerprint of ``text`` as eight little-endian bytes."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
