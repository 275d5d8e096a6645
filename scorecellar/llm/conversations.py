"""Split multi-turn conversations into segments for packing, with loss only on the responses.

Turns are tokenised without a shuffle. A running total of their lengths gives each turn's token
offset in its conversation, and only turns in the same sequence-length window are then grouped.
This handles arbitrary skew in conversation size, and turns of any length.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.packing import SequenceLimits, split_examples
from scorecellar.llm.token_ids import ID
from scorecellar.operators.lookup import Lookup
from scorecellar.operators.ordering import with_running_totals
from scorecellar.runtime import pin


def split_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Split conversations into segments like those of :func:`split_examples`.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is encoded as
    the token ids of ``<role>:``, then those of its text, then ``end_id``. For roles in
    ``loss_roles``, the text and end tokens contribute to the loss; a segment's ``loss_marks`` mask
    has a 1 for each such token. A conversation is split every ``limits.tokens`` tokens, and again
    wherever a segment reaches ``limits.loss_tokens`` and more loss tokens follow in that window.
    Its ``conv_id`` becomes the segments' ``doc_id``.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Turns
    are sorted by ``turn`` ascending, nulls first, with ties broken by a content hash. Duplicate
    rows are kept as repeated turns.
    """
    prepared_df = turns.select(
        F.col("conv_id").alias("doc_id"),
        "turn",
        F.concat_ws("", "role", F.lit(":")).alias("header"),
        "text",
        F.col("role").isin(*loss_roles).alias("bears_loss"),
        F.monotonically_increasing_id().alias("serial"),
    ).withColumn("tie", F.xxhash64("header", "text"))
    length_only_limits = replace(limits, loss_tokens=limits.tokens)
    passthrough_cols = "turn", "tie", "serial", "bears_loss"
    segments_df = split_examples(
        prepared_df,
        tokenizer_file,
        end_id,
        length_only_limits,
        "header",
        passthrough_cols,
    )
    # Materialise so that every downstream read sees the same generated ``serial`` ids.
    segments_df = pin(
        segments_df.select("*", "carried.*").drop("carried", "doc_tokens")
    )
    return _split_by_loss_tokens(
        _build_token_windows(_with_token_offsets(segments_df), limits.tokens),
        limits.loss_tokens,
    )


def _with_token_offsets(segments_df: DataFrame) -> DataFrame:
    """Add each segment's token offset (``place``) and conversation length (``doc_tokens``)."""
    sort_key = F.struct("doc_id", "turn", "tie", "serial", "start").alias("order")
    totals_df = with_running_totals(
        segments_df.select(sort_key, "length"), ["length"], "order"
    )
    totals_df = pin(
        totals_df.select("order.*", "length", "length_before").drop("turn", "tie")
    )
    span_aggs = F.min("length_before").alias("origin"), F.sum("length").alias(
        "doc_tokens"
    )
    doc_spans = Lookup.of(totals_df.groupBy("doc_id").agg(*span_aggs), "doc_id")
    offset = (F.col("length_before") - F.col("origin")).alias("place")
    offsets_df = doc_spans.join(totals_df).select(
        "serial", "start", "doc_tokens", offset
    )
    return segments_df.join(offsets_df, ["serial", "start"])


def _build_token_windows(segments_df: DataFrame, window_size: int) -> DataFrame:
    """Build ``ids`` and ``loss_marks`` for each fixed-size window, starting at offset ``first``."""
    offset, length, window_start = map(F.col, ("place", "length", "first"))
    window_starts = F.sequence(
        offset - offset % window_size, offset + length - 1, F.lit(window_size)
    )
    low = F.greatest(window_start - offset, F.lit(0))
    high = F.least(window_start + window_size - offset, length)
    non_loss_tokens = length - F.when(
        F.col("bears_loss"), F.col("loss_tokens")
    ).otherwise(0)
    loss_mask = F.rpad(
        F.repeat(F.lit("0"), non_loss_tokens.cast("int")),
        length.cast("int"),
        F.lit("1"),
    )
    window_slice = F.struct(
        offset,
        _slice_tokens(F.col("ids"), low, high - low, ID.itemsize).alias("ids"),
        _slice_tokens(loss_mask, low, high - low).alias("marks"),
    )
    ids = F.aggregate("shares.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        segments_df.withColumn("first", F.explode(window_starts))
        .groupBy("doc_id", "doc_tokens", "first")
        .agg(F.sort_array(F.collect_list(window_slice)).alias("shares"))
        .withColumns({"ids": ids, "loss_marks": F.array_join("shares.marks", "")})
        .drop("shares")
    )


def _split_by_loss_tokens(windows_df: DataFrame, max_loss_tokens: int) -> DataFrame:
    """Split each window after every ``max_loss_tokens`` loss tokens, unless no more follow."""
    segment_pattern = F.lit(f"(?:0*+1){{1,{max_loss_tokens}}}+(?:0++$)?|0++")
    offset = F.length(F.array_join(F.slice("each", 1, "number"), ""))
    length = F.length("loss_marks").cast("long")
    return (
        windows_df.withColumn(
            "each", F.regexp_extract_all("loss_marks", segment_pattern, 0)
        )
        .drop("loss_marks")
        .select("*", F.posexplode("each").alias("number", "loss_marks"))
        .select(
            "doc_id",
            (F.col("first") + offset).alias("start"),
            length.alias("length"),
            F.length(F.replace("loss_marks", F.lit("0")))
            .cast("long")
            .alias("loss_tokens"),
            "doc_tokens",
            _slice_tokens(F.col("ids"), offset, length, ID.itemsize).alias("ids"),
            "loss_marks",
        )
    )


def _slice_tokens(
    tokens: Column, offset: Column, length: Column, width: int = 1
) -> Column:
    """Slice ``length`` fixed-width tokens from a string or binary column, from ``offset`` on."""
    return F.substr(
        tokens, (width * offset + 1).cast("int"), (width * length).cast("int")
    )
