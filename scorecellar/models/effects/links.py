"""Repeatedly aggregate values over the edges between two keys' levels without reshuffling edges.

The edges are hash-partitioned once into blocks by the other key. In each pass, a block receives one
value for each level of the first key that it contains, and returns one. The routing tables listing
those levels are cached in the levels' ``home`` partitions, so messages carry no level IDs either.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.operators.tiles import TiledIndex
from scorecellar.runtime import ship_package

EDGES_PER_BLOCK = 1_000_000

_EDGE_DTYPE = np.dtype([("level", "i4"), ("other", "i4"), ("n", "u4")])
_MESSAGE_SCHEMA = "home int, block int, values array<double>"


@dataclass(frozen=True)
class EdgeBlocks:
    """Cached edges of ``key`` partitioned by ``block``, and routing tables partitioned by ``home``.

    ``kind`` is the SQL type of ``key``.
    """

    key: str
    kind: str
    blocks: TiledIndex
    routes: TiledIndex

    @classmethod
    @contextmanager
    def hold(
        cls, df: DataFrame, key: str, other_key: str, n_rows: int
    ) -> Iterator[Self]:
        """Build and cache the edge blocks and routing tables for the duration of the context.

        Duplicate rows become one weighted edge, so a hot level has only one edge per neighbor.
        """
        spark = df.sparkSession
        key_type = df.schema[key].dataType.simpleString()
        ship_package(spark)
        n_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / EDGES_PER_BLOCK)
        )
        schema = f"block int, links binary, routes array<struct<home int, levels array<{key_type}>>>"
        packed_df = (
            df.groupBy(F.col(key).alias("level"), F.col(other_key).alias("other"))
            .count()
            .withColumns(
                {
                    "home": _hash_partition_id("level", n_partitions),
                    "block": _hash_partition_id("other", n_partitions),
                }
            )
            .groupBy("block")
            .applyInArrow(_pack_edge_block, schema)
        )
        with TiledIndex.hold(packed_df, "block", n_partitions) as blocks:
            routes_df = blocks.rows.select("block", F.inline("routes"))
            with TiledIndex.hold(routes_df, "home", n_partitions) as routes:
                # Spark only uses the partitioning of cached data once it has been materialized.
                routes.rows.count()
                yield cls(
                    key,
                    key_type,
                    TiledIndex(blocks.rows.drop("routes"), "block", n_partitions),
                    routes,
                )

    def round_trip(
        self, levels_df: DataFrame, value: Column, penalty: float
    ) -> DataFrame:
        """Propagate ``value`` to the other key and back.

        Computes the shrunken mean of ``value`` per level of the other key, then sums those means
        over the rows of each level of ``key`` as ``pushed``.
        """
        home_partition = _hash_partition_id(self.key, self.routes.width)
        values_df = levels_df.select(self.key, value, home_partition).toDF(
            "level", "value", "home"
        )
        messages_df = _apply_cogrouped(
            values_df, self.routes, _scatter, _MESSAGE_SCHEMA
        )
        replies_df = _apply_cogrouped(
            messages_df,
            self.blocks,
            partial(_compute_block_replies, penalty),
            _MESSAGE_SCHEMA,
        )
        sums_df = _apply_cogrouped(
            replies_df, self.routes, _gather, f"level {self.kind}, value_sum double"
        )
        return sums_df.toDF(self.key, "pushed")


def _hash_partition_id(key: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def _apply_cogrouped(
    df: DataFrame, cached_index: TiledIndex, func: Callable, schema: str
) -> DataFrame:
    grouped = df.repartition(cached_index.width, cached_index.key).groupBy(
        cached_index.key
    )
    cogrouped = grouped.cogroup(cached_index.rows.groupBy(cached_index.key))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def _pack_edge_block(pairs: pa.Table) -> pa.Table:
    """Pack one block's edges into a row. Levels are numbered by ``home``, in routing table order."""
    pairs = pairs.sort_by("home")
    encoded_level, encoded_other = (
        pairs[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in ("level", "other")
    )
    edges = np.empty(pairs.num_rows, _EDGE_DTYPE)
    edges["level"], edges["other"] = encoded_level.indices, encoded_other.indices
    edges["n"] = pairs["count"].cast(pa.uint32())
    home_ids, first_indices = np.unique(pairs["home"], return_index=True)
    level_offsets = np.append(
        edges["level"][first_indices], np.int32(len(encoded_level.dictionary))
    )
    levels = pa.ListArray.from_arrays(level_offsets, encoded_level.dictionary)
    routes = pa.StructArray.from_arrays(
        [pa.array(home_ids), levels], ["home", "levels"]
    )
    routes = pa.ListArray.from_arrays([0, len(routes)], routes)
    return pa.table(
        {"block": pairs["block"][:1], "links": [edges.tobytes()], "routes": routes}
    )


def _scatter(levels: pa.Table, routes: pa.Table) -> pa.Table:
    requested_levels = routes["levels"].combine_chunks()
    indices = pc.index_in(
        requested_levels.flatten(), value_set=levels["level"].combine_chunks()
    )
    values = pa.ListArray.from_arrays(
        requested_levels.offsets, levels["value"].combine_chunks().take(indices)
    )
    return routes.select(["home", "block"]).append_column("values", values)


def _compute_block_replies(
    penalty: float, messages: pa.Table, block: pa.Table
) -> pa.Table:
    messages = messages.sort_by("home")
    edges = np.frombuffer(block["links"][0].as_buffer(), _EDGE_DTYPE)
    values, (level_ids, other_ids, weights) = messages["values"].combine_chunks(), (
        edges[field] for field in _EDGE_DTYPE.names
    )
    forward_sums = np.bincount(
        other_ids, weights * values.flatten().to_numpy()[level_ids]
    )
    backward_sums = np.bincount(
        level_ids,
        weights
        * (forward_sums / (np.bincount(other_ids, weights) + penalty))[other_ids],
    )
    reply_values = pa.ListArray.from_arrays(values.offsets, backward_sums)
    return messages.select(["home", "block"]).append_column("values", reply_values)


def _gather(replies: pa.Table, routes: pa.Table) -> pa.Table:
    levels = pc.list_flatten(routes.sort_by("block")["levels"])
    values = pc.list_flatten(replies.sort_by("block")["values"])
    grouped = pa.table({"level": levels, "value": values}).group_by(
        "level", use_threads=False
    )
    return grouped.aggregate([("value", "sum")])
