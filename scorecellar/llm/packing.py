"""Pack training examples into sequences subject to three simultaneous limits.

Each sequence has a maximum number of tokens, segments (which bound the attention mask) and loss
tokens (which bound the logits that are kept). This is vector bin packing, solved here with the
dot-product heuristic of Panigrahy et al. (2011): of all pieces that fit the open sequence, pick the
one whose demand vector has the largest weighted dot product with the remaining capacity.

Texts are tokenised once, before any shuffle. Their pieces are hash-partitioned into bounded pools
that are packed independently, so token ids are shuffled once and no pool grows with the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorecellar.llm.arrays import offsets, concat_ranges, to_list_array
from scorecellar.llm.chunks import flat_map_texts
from scorecellar.llm.rows import pack_rows, unpack_rows
from scorecellar.llm.token_ids import ID, encoder_for
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import pin_with_metrics, ship_package

# Each pool wastes about half a sequence, and packing time is quadratic in the pool size.
PIECES_PER_POOL = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, input_ids array<int>, loss_mask array<boolean>,"
    " segment_lengths array<int>, doc_ids array<long>"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def split_examples(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each row, splitting it into pieces only if it does not fit in a single sequence.

    An example consists of the token ids of the optional ``prompt`` column (excluded from the loss),
    then those of ``text``, then ``end_id``. Nulls are treated as empty, so every row yields at least
    one piece. Duplicate rows yield duplicate pieces. Only the driver reads the tokenizer file.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the row's ``doc_tokens``, and its
    ``ids`` as little-endian uint32 values. The last ``loss_tokens`` tokens contribute to the loss.
    Any ``passthrough_cols`` are included in the ``carried`` struct.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    split_chunk = partial(
        _tokenize_and_split_chunk,
        docs.sparkSession.sparkContext.broadcast(definition),
        end_id,
        limits,
    )
    prompt_col = (F.col(prompt) if prompt else F.lit("")).alias("prompt")
    extra_cols = (
        [F.struct(*passthrough_cols).alias("carried")] if passthrough_cols else []
    )
    examples = docs.select(
        F.col("doc_id").cast("long"), "text", prompt_col, *extra_cols
    )
    schema = StructType([*StructType.fromDDL(_PIECE_SCHEMA), *examples.schema[3:]])
    return flat_map_texts(examples, split_chunk, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence (zero-based, no gaps).

    ``pieces`` must have ``doc_id``, ``start``, ``length`` and ``loss_tokens``. Ties are broken by a
    hash of these columns, so the result does not depend on the cluster, except that pieces equal
    in all four may swap positions. Sequence ids are not contiguous.
    """
    assignment_fields = StructType.fromDDL("sequence_id long, offset long").fields
    schema = StructType([*pack_rows(pieces).schema.toNullable(), *assignment_fields])

    def assign_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, limits).select(schema.names)

    assigned_df = _group_into_pools(pieces, pool_pieces).applyInArrow(
        assign_pool, schema
    )
    return unpack_rows(
        assigned_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def build_training_sequences(
    pieces: DataFrame,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Build sequences from :func:`split_examples` output, packed as in :func:`assign_pieces_to_sequences`.

    ``input_ids`` and ``loss_mask`` are padded to the token limit. ``segment_lengths`` and
    ``doc_ids`` have one entry per piece, from which a trainer derives positions and attention masks.
    If the loss tokens are not all at the end of a piece, supply ``loss_marks``: a 0 or 1 per token.
    """

    def assemble_pool(pool: pa.Table) -> pa.Table:
        return _assemble_sequences(_pack_pool(pool, limits), pad_id, limits.tokens)

    return _group_into_pools(pieces, pool_pieces).applyInArrow(
        assemble_pool, _SEQUENCE_SCHEMA
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield each bin's item indices using the dot-product heuristic. ``demands`` has a row per dimension.

    Dimensions are normalised by bin capacity and weighted by total demand, so the scarcest one
    has the most influence. Ties go to the first item.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "a piece exceeds the limits; cut the examples with the same limits"
        )
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    pending = np.arange(demands.shape[1])
    pending_demands = demands.astype(float)
    while len(pending):
        free_capacity = capacity.astype(float)
        is_pending = np.ones(len(pending), bool)
        items = []
        candidates = np.arange(len(pending))
        candidate_demands = pending_demands
        while len(candidates):
            best = candidates[
                ((weights * free_capacity)[:, None] * candidate_demands)
                .sum(axis=0)
                .argmax()
            ]
            free_capacity -= pending_demands[:, best]
            is_pending[best] = False
            items.append(pending[best])
            is_eligible = is_pending[candidates] & (
                candidate_demands <= free_capacity[:, None]
            ).all(axis=0)
            candidates = candidates[is_eligible]
            candidate_demands = candidate_demands.compress(is_eligible, axis=1)
        yield items
        pending = pending[is_pending]
        pending_demands = pending_demands.compress(is_pending, axis=1)


def _tokenize_and_split_chunk(
    definition: Broadcast, end_id: int, limits: SequenceLimits, chunk: pa.RecordBatch
) -> list:
    encoder = encoder_for(definition.value)
    (prompt_ids, prompt_lengths), (text_ids, text_lengths) = map(
        encoder.encode, (chunk["prompt"], chunk["text"])
    )
    total_lengths = prompt_lengths + text_lengths + 1
    section_lengths = np.stack(
        [prompt_lengths, text_lengths, np.ones_like(text_lengths)], axis=1
    )
    token_types = np.tile(np.uint8([0, 1, 2]), len(section_lengths)).repeat(
        section_lengths.ravel()
    )
    ids = np.full(len(token_types), end_id, ID)
    ids[token_types == 0], ids[token_types == 1] = prompt_ids, text_ids

    pieces = []
    for row_index, (prompt_length, total_length) in enumerate(
        zip(prompt_lengths.tolist(), total_lengths.tolist())
    ):
        start = 0
        while start < total_length:
            loss_start = max(start, prompt_length)
            end = min(
                total_length, start + limits.tokens, loss_start + limits.loss_tokens
            )
            pieces.append((row_index, start, end - start, max(end - loss_start, 0)))
            start = end
    row_indices, starts, lengths, loss_lengths = np.array(pieces).T.copy()
    serialized_ids = [
        piece.tobytes() for piece in np.split(ids, offsets(lengths)[1:-1])
    ]
    doc_ids, *extra_cols = (
        chunk.drop_columns(["text", "prompt"]).take(row_indices).columns
    )
    return [
        doc_ids,
        starts,
        lengths,
        loss_lengths,
        total_lengths[row_indices],
        serialized_ids,
        *extra_cols,
    ]


def _group_into_pools(pieces: DataFrame, pool_pieces: int) -> GroupedData:
    """Wrap each piece in a ``row`` struct and hash into ``pools`` groups of about ``pool_pieces``."""
    ship_package(pieces.sparkSession)
    demands = {name: F.col(name).cast("long") for name in ("length", "loss_tokens")}
    piece_hash = F.xxhash64("doc_id", "start", *demands)
    # Materialise so that a retried task sees the same serial numbers.
    pinned_df, metrics = pin_with_metrics(
        pack_rows(
            pieces, draw=piece_hash, serial=F.monotonically_increasing_id(), **demands
        ),
        n=F.count("*"),
    )
    # Heavily duplicated pieces would skew their pool, so salt their hash with the serial number.
    hot_keys_df = (
        pinned_df.groupBy("draw").count().where(F.col("count") > pool_pieces // 16)
    )
    salted_hash = F.xxhash64("draw", F.when(F.isnotnull("count"), F.col("serial")))
    num_pools = max(1, math.ceil(metrics["n"] / pool_pieces))
    return (
        Lookup.of(hot_keys_df, "draw")
        .join(pinned_df)
        .select(
            "row",
            *demands,
            salted_hash.alias("draw"),
            F.lit(num_pools).cast("long").alias("pools")
        )
        .withColumn("pool", F.pmod("draw", "pools"))
        .groupBy("pool")
    )


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    """Return a pool's pieces in packing order, with ``sequence_id`` and ``offset`` added."""
    pool = pool.sort_by("draw")
    lengths = pool["length"].to_numpy()
    loss_lengths = pool["loss_tokens"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), loss_lengths])
    bins = list(pack_bins(demands, np.array(astuple(limits))))
    order = np.concatenate(bins)
    bin_sizes = list(map(len, bins))
    pool_offsets = offsets(lengths[order])[:-1]
    sequence_ids = (
        np.arange(len(bins)) * pool["pools"][0].as_py() + pool["pool"][0].as_py()
    )
    return (
        pool.take(order)
        .append_column("sequence_id", pa.array(sequence_ids.repeat(bin_sizes)))
        .append_column(
            "offset",
            pa.array(
                pool_offsets - pool_offsets[offsets(bin_sizes)[:-1]].repeat(bin_sizes)
            ),
        )
    )


def _assemble_sequences(
    packed_pool: pa.Table, pad_id: int, sequence_length: int
) -> pa.Table:
    pieces = packed_pool["row"].combine_chunks()
    piece_offsets, lengths, loss_lengths = (
        packed_pool[c].to_numpy() for c in ("offset", "length", "loss_tokens")
    )
    sequence_ids, sequence_indices, segment_counts = np.unique(
        packed_pool["sequence_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    starts = sequence_indices * sequence_length + piece_offsets
    widths = np.full(len(sequence_ids), sequence_length)
    input_ids = np.full(widths.sum(), pad_id, np.int32)
    loss_mask = np.zeros(widths.sum(), bool)
    input_ids[concat_ranges(starts, lengths)] = np.frombuffer(
        b"".join(pieces.field("ids").to_pylist()), ID
    )
    if pieces.type.get_field_index("loss_marks") < 0:
        loss_mask[concat_ranges(starts + lengths - loss_lengths, loss_lengths)] = True
    else:
        loss_flags = "".join(pieces.field("loss_marks").to_pylist()).encode()
        loss_mask[concat_ranges(starts, lengths)] = np.frombuffer(
            loss_flags, np.uint8
        ) == ord("1")
    return pa.table(
        {
            "sequence_id": sequence_ids,
            "input_ids": to_list_array(input_ids, widths),
            "loss_mask": to_list_array(loss_mask, widths),
            "segment_lengths": to_list_array(lengths.astype(np.int32), segment_counts),
            "doc_ids": to_list_array(pieces.field("doc_id"), segment_counts),
        }
    )
