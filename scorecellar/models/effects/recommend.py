"""Recommend each user's top unseen items from a global item ranking."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecellar.operators.lookup import Lookup
from scorecellar.operators.ordering import with_row_number
from scorecellar.runtime import pin

_MASK_BITS = 32
_INITIAL_DEPTH = 1024


def recommend_top_unseen(
    seen_df: DataFrame,
    items_df: DataFrame,
    user_col: str,
    item_col: str,
    order_by: list[Column],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` unseen items for each user in ``seen_df``, ranked by ``order_by``.

    Avoids a cross join of users and items. Items are ranked once, and each user's seen ranks are
    packed into bitmasks, one per block of 32 ranks. The top unseen ranks must be in the first
    blocks, in a block that has a mask, or just after one, so only those blocks are checked,
    regardless of the size of the user's history.
    """
    top_items, masks_df = _build_seen_masks(
        seen_df, with_row_number(items_df, "_rank", order_by), user_col, item_col, limit
    )
    all_users_df = (
        seen_df.select(user_col)
        .distinct()
        .withColumns({"block": F.lit(0), "mask": F.lit(0)})
    )

    def make_empty_block(block: Column) -> Column:
        return F.struct(
            block.cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("mask")
        )

    block_offsets = range(math.ceil(limit / _MASK_BITS))
    candidate_blocks = F.array(
        F.struct("block", "mask"),
        *(make_empty_block(F.lit(offset)) for offset in block_offsets),
        *(make_empty_block(F.col("block") + 1 + offset) for offset in block_offsets),
    )
    blocks_df = (
        masks_df.unionByName(all_users_df)
        .repartition(user_col)
        .select(user_col, F.inline(candidate_blocks))
        .groupBy(user_col, "block")
        .agg(F.bit_or("mask").alias("mask"))
        .withColumn("free", _MASK_BITS - F.bit_count("mask"))
        .where(F.col("free") > 0)
    )
    cumulative_unseen = F.sum("free").over(
        Window.partitionBy(user_col).orderBy("block")
    )
    cumulative_df = blocks_df.withColumn(
        "free_before", cumulative_unseen - F.col("free")
    )
    selected_blocks_df = cumulative_df.where(F.col("free_before") < limit)

    bits = F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))
    unseen_bits = F.filter(bits, lambda bit: F.getbit("mask", bit) == 0)
    selected_bits = F.slice(unseen_bits, 1, (limit - F.col("free_before")).cast("int"))
    recommendations_df = selected_blocks_df.select(
        user_col, "block", "free_before", F.posexplode(selected_bits)
    ).select(
        user_col,
        (F.col("free_before") + F.col("pos") + 1).cast("int").alias("position"),
        (F.col("block") * _MASK_BITS + F.col("col") + 1).alias("_rank"),
    )
    return (
        Lookup(top_items.table, "_rank", top_items.size_bytes)
        .join(recommendations_df, "inner")
        .drop("_rank")
    )


def _build_seen_masks(
    seen_df: DataFrame, ranked_df: DataFrame, user_col: str, item_col: str, limit: int
) -> tuple[Lookup, DataFrame]:
    """Return enough top items to leave every user ``limit`` unseen ranks, and their seen bitmasks.

    Lower-ranked items cannot affect the result, so most of the history is filtered out map-side.
    """
    depth = max(_INITIAL_DEPTH, 2 * limit)
    offset = F.col("_rank") - 1
    while True:
        top_items = Lookup.of(ranked_df.where(offset < depth), item_col)
        masks_df = pin(
            top_items.select("_rank")
            .join(seen_df.select(user_col, item_col), "inner")
            .groupBy(user_col, F.floor(offset / _MASK_BITS).alias("block"))
            .agg(F.bit_or(F.pow(2, offset % _MASK_BITS).cast("bigint")).alias("mask"))
        )
        seen_counts_df = masks_df.groupBy(user_col).agg(
            F.sum(F.bit_count("mask")).alias("n_seen")
        )
        required_depth = (seen_counts_df.agg(F.max("n_seen")).first()[0] or 0) + limit
        if required_depth <= depth:
            return top_items, masks_df
        depth = 8 * required_depth
