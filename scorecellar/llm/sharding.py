"""Sharding with a k-d tree over metadata columns, implemented entirely in Spark SQL.

Each node is split along its widest dimension at the byte-weighted median until every leaf holds one
shard's worth of bytes. Shards are therefore equal in size and contain similar documents. A node's
id is the number of its first shard, so a leaf's id is its shard number.

The tree is built from aggregates, not individual rows. Rows at the same point are aggregated once
into buckets (the ``parcel`` column), a few hundred per shard, and only those buckets are rescanned
at each level. Large nodes use histograms to approximate their medians. Small nodes are
repartitioned once and then sorted within each task.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorecellar.functions.draws import uniform
from scorecellar.llm.cuts import KEY_BITS, find_weighted_cutoffs
from scorecellar.llm.rows import pack_rows, unpack_rows
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import observe_metrics, pin, pin_with_metrics

RECORD_HEADER_BYTES = 16

# A bucket's sort key along a dimension is its coordinate followed by tie-breaking hash bits.
_COORDINATE_BITS = 22
_TIE_BITS = KEY_BITS - _COORDINATE_BITS

# Numeric dimensions are quantised to at least this many steps, with several steps per shard.
_MIN_STEPS = 256
_STEPS_PER_SHARD = 4
_GRID_WIDTH = 2 ** (_COORDINATE_BITS - 1)

# Allowed error of a median, as a fraction of one shard. Also determines the bucket size.
MEDIAN_TOLERANCE = 0.002

# Maximum number of buckets in a node for a single task to build the rest of its subtree.
MAX_SORTED_PARCELS = 2**14

# Slots are numbered in blocks so that no task has to sort a whole shard.
_MIN_BLOCKS = 32
_BYTES_PER_BLOCK = 32 * 2**20
_SLOTS_PER_RUN = 2**14

# The slots of a row's duplicates are collected into one array, so rows with more duplicates than
# this are salted and treated as distinct.
_MAX_COPIES = 1024


def stored_bytes(text: Column | str) -> Column:
    """Return a document's stored size: its UTF-8 byte length (0 for null) plus a record header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    together: str | None = None,
    size: Column | str = "size",
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns to rows that have a ``doc_id`` and a ``size``.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Slots are contiguous and
    order a shard's rows pseudo-randomly but deterministically. Rows with the same value in the
    ``together`` column are co-located, unless the group is too large for one shard. A split
    deviates from its median by at most half a row or co-located group, or otherwise by about
    ``MEDIAN_TOLERANCE`` of a shard.

    Numeric dimensions are quantised on a log scale, with null and NaN mapped to 0. Other dimensions
    are categorical, with null as its own category. Rows that share a frequent value are split by a
    hash of the id. Rows with the same id, size and dimensions are duplicates, such as those created
    by mixing. They are numbered and spaced evenly across their shard; if they exceed one shard or
    ``_MAX_COPIES`` rows, they are split by input position. A null size counts as 0. Small inputs
    may leave some shards empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    packed = pack_rows(
        rows,
        point=F.array(*(_coordinate(rows, name) for name in dimensions)),
        tie=F.xxhash64("doc_id", size, *dimensions, together or F.lit(None)),
        weight=F.coalesce(size, F.lit(0)).cast("long"),
        group=F.xxhash64(together or F.lit(None)),
    )
    axes = range(len(dimensions))
    points, metrics = _distinct_points(packed, axes)
    shards = shards or max(1, math.ceil(metrics["bytes"] / target_bytes))
    shard_bytes = metrics["bytes"] / shards
    if (
        metrics["most_copies"] > _MAX_COPIES
        or metrics["most_copied_bytes"] > shard_bytes
    ):
        packed = _salt_duplicate_rows(packed, points, shard_bytes)
        points, _ = _distinct_points(packed, axes)

    steps = [
        _num_grid_steps(shards) if _is_numeric(rows, name) else _GRID_WIDTH
        for name in dimensions
    ]
    grid_point = _scale_to_grid(metrics["lows"], metrics["highs"], steps)
    points = points.withColumns(
        {"point": grid_point, "identity": F.col("tie"), "tied_bytes": F.col("weight")}
    )
    if together is not None:
        points = pin(_colocate_groups(points, shard_bytes))
    tolerance = MEDIAN_TOLERANCE * shard_bytes
    points = _assign_parcels(points, max(1.0, tolerance))
    sharded_points = _build_kd_tree(points, axes, shards, tolerance).join(points)

    slots = _assign_slots(
        sharded_points,
        blocks=max(_MIN_BLOCKS, math.ceil(shard_bytes / _BYTES_PER_BLOCK)),
    )
    # No ``tie`` value is heavily skewed, and the join reuses the window's partitioning.
    copy_index = F.row_number().over(Window.partitionBy("tie").orderBy("tie")) - 1
    with_slots = packed.withColumn("copy", copy_index).join(slots, "tie")
    return unpack_rows(with_slots, shard=F.col("node"), slot=F.get("slots", "copy"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard."""
    repartitioned = sharded.repartition(
        "shard", F.floor(F.col("slot") / _SLOTS_PER_RUN)
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _is_numeric(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, NumericType)


def _coordinate(rows: DataFrame, name: str) -> Column:
    if not _is_numeric(rows, name):
        return F.xxhash64(name).cast("double")
    value = F.col(name).cast("double")
    return F.when(
        F.abs(value) < math.inf, F.signum(value) * F.log1p(F.abs(value))
    ).otherwise(0.0)


def _bounds_aggregates(axes: range) -> tuple[Column, Column]:
    """Return aggregate expressions for the minimum and maximum coordinate along each axis."""
    coords = [F.col("point")[axis] for axis in axes]
    return F.array(*map(F.min, coords)).alias("lows"), F.array(
        *map(F.max, coords)
    ).alias("highs")


def _distinct_points(
    packed: DataFrame, axes: range
) -> tuple[DataFrame, dict[str, Any]]:
    """Return one narrow row per ``tie`` hash with its duplicate ``count``, plus global metrics."""
    lows, highs = _bounds_aggregates(axes)
    points = packed.groupBy("tie").agg(
        lows.alias("point"),
        F.min("group").alias("group"),
        F.count("*").alias("count"),
        F.sum("weight").alias("weight"),
    )
    return pin_with_metrics(
        points,
        lows=lows,
        highs=highs,
        bytes=F.coalesce(F.sum("weight"), F.lit(0)),
        most_copies=F.coalesce(F.max("count"), F.lit(0)),
        most_copied_bytes=F.coalesce(F.max(_duplicated_row_bytes()), F.lit(0)),
    )


def _duplicated_row_bytes() -> Column:
    return F.when(F.col("count") > 1, F.col("weight"))


def _num_grid_steps(shards: int) -> int:
    """Return a numeric dimension's step count, a power of two so that it divides the grid width."""
    min_steps = max(_MIN_STEPS, _STEPS_PER_SHARD * shards)
    return min(_GRID_WIDTH, 2 ** (min_steps - 1).bit_length())


def _scale_to_grid(
    lows: list[float | None], highs: list[float | None], steps: list[int]
) -> Column:
    """Min-max scale ``point`` to integer coordinates, so all dimensions span the same range."""
    coords = []
    for axis, (low, high, n_steps) in enumerate(zip(lows, highs, steps)):
        normalized = (
            F.lit(0) if low == high else (F.col("point")[axis] - low) / (high - low)
        )
        coords.append(
            F.floor(normalized * n_steps + 0.5).cast("long") * (_GRID_WIDTH // n_steps)
        )
    return F.array(*coords)


def _salt_duplicate_rows(
    packed: DataFrame, points: DataFrame, max_bytes: float
) -> DataFrame:
    """Salt the ``tie`` hash of duplicate rows that are too numerous or too large for one shard."""
    oversized = points.where(
        (F.col("count") > _MAX_COPIES) | (_duplicated_row_bytes() > max_bytes)
    )
    skewed_keys = Lookup.of(oversized.select("tie"), "tie")
    # Materialise the salted rows so that every later pass sees the same generated ids.
    salted_key = F.xxhash64("tie", F.monotonically_increasing_id())
    salted = pin(skewed_keys.join(packed, "left_semi").withColumn("tie", salted_key))
    return skewed_keys.join(packed, "left_anti").unionByName(salted)


def _colocate_groups(points: DataFrame, max_bytes: float) -> DataFrame:
    """Move each group of at most ``max_bytes`` to one anchor point so that it cannot be split."""
    group_bytes = F.sum("weight")
    anchors = (
        points.groupBy("group")
        .agg(
            F.min(F.struct("tie", "point"))
            .withField("tied_bytes", group_bytes)
            .alias("anchor"),
            ((F.count("*") > 1) & (group_bytes <= max_bytes)).alias("gathered"),
        )
        .where("gathered")
    )
    overrides = {
        name: F.coalesce(f"anchor.{name}", name)
        for name in ("point", "tie", "tied_bytes")
    }
    return (
        Lookup.of(anchors, "group")
        .join(points)
        .withColumns(overrides)
        .select(*points.columns)
    )


def _assign_parcels(points: DataFrame, bucket_bytes: float) -> DataFrame:
    """Hash the rows at each point into ``parcel`` buckets of about ``bucket_bytes``.

    A ``tie`` whose rows exceed that size gets its own bucket.
    """
    with_cells = points.withColumn("cell", F.xxhash64("point"))
    n_buckets = F.ceil(F.sum("weight") / bucket_bytes).alias("parts")
    large_cells = Lookup.of(
        with_cells.groupBy("cell").agg(n_buckets).where(F.col("parts") > 1), "cell"
    )
    hash_bucket = F.xxhash64("cell", F.pmod("tie", F.coalesce("parts", F.lit(1))))
    bucket_id = F.when(F.col("tied_bytes") > bucket_bytes, F.col("tie")).otherwise(
        hash_bucket
    )
    passthrough_cols = "identity", "count", "point", "weight"
    return large_cells.join(with_cells).select(
        *passthrough_cols, bucket_id.alias("parcel")
    )


def _build_kd_tree(
    points: DataFrame, axes: range, shards: int, tolerance: float
) -> Lookup:
    """Build the k-d tree and return a lookup from each ``parcel`` bucket to its leaf ``node``."""
    point, _ = _bounds_aggregates(axes)
    buckets = pin(
        points.groupBy(F.col("parcel").alias("tie"))
        .agg(point.alias("point"), F.sum("weight").alias("weight"))
        .withColumn("node", F.lit(0))
    )
    leaf_counts = [
        _leaf_count(shards, depth) for depth in range((shards - 1).bit_length())
    ]
    max_node_size = math.inf
    while leaf_counts and max_node_size > MAX_SORTED_PARCELS:
        splits = _split_nodes(buckets, axes, leaf_counts.pop(0), tolerance)
        buckets = pin(_assign_child_nodes(splits.join(buckets)))
        max_node_size = (
            observe_metrics(buckets.groupBy("node").count(), n=F.max("count"))["n"] or 0
        )
    buckets = buckets.withColumn("stem", F.col("node")).repartition("stem")
    for leaves in leaf_counts:
        buckets = _split_subtrees_locally(buckets, axes, leaves)
    return Lookup.of(buckets.select(F.col("tie").alias("parcel"), "node"), "parcel")


def _leaf_count(shards: int, depth: int) -> Column:
    """Return the shard count under a ``node`` at ``depth``. Its lower child has ``leaves // 2``."""

    def bisect_span(span: Column, _: Column) -> Column:
        midpoint = span[0] + F.shiftright(span[1] - span[0], 1)
        lower = F.array(span[0], midpoint)
        upper = F.array(midpoint, span[1])
        return F.when(F.col("node") < midpoint, lower).otherwise(upper)

    iterations = F.array_repeat(F.lit(0), depth)
    return F.aggregate(
        iterations, F.lit([0, shards]), bisect_span, lambda span: span[1] - span[0]
    )


def _key() -> Column:
    coordinate = F.shiftleft(F.col("point")[F.col("axis")], _TIE_BITS)
    return coordinate + F.shiftrightunsigned("tie", 64 - _TIE_BITS)


def _widest_axis(lows: Column, highs: Column) -> Column:
    """Return the axis along which a node is widest, choosing the first on ties."""
    widths = F.zip_with(highs, lows, lambda high, low: high - low)
    return (F.array_position(widths, F.array_max(widths)) - 1).cast("int")


def _split_nodes(
    points: DataFrame, axes: range, leaves: Column, tolerance: float
) -> Lookup:
    """Find each internal node's widest ``axis``, split key (``cut``) and ``upper`` child."""
    lower_leaves = F.shiftright("leaves", 1)
    axis = F.col("axis")
    search_ranges = Lookup.of(
        points.groupBy("node")
        .agg(F.sum("weight").alias("bytes"), *_bounds_aggregates(axes))
        .withColumn("leaves", leaves)
        .where(F.col("leaves") > 1)
        .withColumn("axis", _widest_axis(F.col("lows"), F.col("highs")))
        .select(
            "node",
            axis,
            (F.col("node") + lower_leaves).alias("upper"),
            (F.col("bytes") * (lower_leaves / F.col("leaves"))).alias("goal"),
            F.shiftleft(F.col("lows")[axis], _TIE_BITS).alias("low"),
            (F.shiftleft(F.col("highs")[axis] + 1, _TIE_BITS) - 1).alias("high"),
        ),
        "node",
    )
    return find_weighted_cutoffs(points, _key(), search_ranges, tolerance)


def _assign_child_nodes(with_splits: DataFrame) -> DataFrame:
    child = F.when(_key() > F.col("cut"), F.col("upper")).otherwise(F.col("node"))
    return with_splits.withColumn("node", child).drop("axis", "upper", "cut")


def _split_subtrees_locally(
    buckets: DataFrame, axes: range, leaves: Column
) -> DataFrame:
    """Split each node within the partition of its subtree root (``stem``) to avoid a shuffle."""
    node_window = Window.partitionBy("stem", "node")
    lower_leaves = F.shiftright("leaves", 1)
    coords = [F.col("point")[axis] for axis in axes]
    lows, highs = (
        F.array(*(agg(c).over(node_window) for c in coords)) for agg in (F.min, F.max)
    )
    with_stats = buckets.withColumns(
        {
            "axis": _widest_axis(lows, highs),
            "bytes": F.sum("weight").over(node_window),
            "leaves": leaves,
        }
    )
    midpoint = (
        F.sum("weight").over(node_window.orderBy(_key(), "tie")) - F.col("weight") / 2
    )
    is_upper = midpoint >= F.col("bytes") * (lower_leaves / F.col("leaves"))
    child = F.col("node") + F.when(is_upper, lower_leaves).otherwise(0)
    return with_stats.withColumn("node", child).select(*buckets.columns)


def _assign_slots(points: DataFrame, blocks: int) -> DataFrame:
    """Return the ``node`` and the ``slots`` of all copies for each original ``tie`` hash.

    A shard is treated as a ring, with a row's copies evenly spaced from a random offset.
    """
    ring_pos = (uniform("identity") + F.col("copy") / F.col("count")) % 1
    copies = pin(
        points.select("identity", "node", "count")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .select(
            "identity",
            "node",
            ring_pos.alias("turn"),
            F.floor(ring_pos * blocks).alias("block"),
        )
    )
    offset = F.sum("count").over(Window.partitionBy("node").orderBy("block")) - F.col(
        "count"
    )
    block_offsets = copies.groupBy("node", "block").count().withColumn("start", offset)
    rank_in_block = F.row_number().over(
        Window.partitionBy("node", "block").orderBy("turn", "identity")
    )
    return (
        copies.withColumn("place", rank_in_block - 1)
        .join(block_offsets, ["node", "block"])
        .groupBy(F.col("identity").alias("tie"), "node")
        .agg(
            F.sort_array(F.collect_list(F.col("start") + F.col("place"))).alias("slots")
        )
    )
