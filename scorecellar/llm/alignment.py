"""Batched Smith-Waterman local alignment of word sequences."""

import numpy as np
import pyarrow as pa

from scorecellar.llm.arrays import flatten_list_array, batch_slices

# Per-word score for a match, and penalties for a substitution and an insertion or deletion.
MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1

_MAX_CELLS_PER_BATCH = 100_000

# Each cell packs its alignment's start column into these low bits, and its score above them.
_START_BITS = 32


def align(queries: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the score, start and end of each query's best local alignment within its target.

    Both inputs are Arrow lists of 32-bit word codes; the result has three rows and one column per
    pair. Pairs of similar size are batched and aligned one query word at a time, so memory is
    linear in the target lengths.
    """
    query_lengths = flatten_list_array(queries)[1]
    target_lengths = flatten_list_array(targets)[1]
    alignments = np.zeros((3, len(target_lengths)), np.int64)
    size_buckets = np.frexp(query_lengths)[1] * 64 + np.frexp(target_lengths)[1]
    for bucket_indices in (
        np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
    ):
        for batch_slice in batch_slices(
            target_lengths[bucket_indices] + 1, _MAX_CELLS_PER_BATCH
        ):
            pair_indices = bucket_indices[batch_slice]
            alignments[:, pair_indices] = _align_block(
                _pad_lists(queries.take(pair_indices), 2**32),
                _pad_lists(targets.take(pair_indices), 2**33),
            )
    return alignments


def _pad_lists(lists: pa.Array, pad_value: int) -> np.ndarray:
    values, lengths = flatten_list_array(lists)
    padded = np.full((len(lengths), lengths.max()), pad_value)
    padded[np.arange(lengths.max()) < lengths[:, None]] = values
    return padded


def _align_block(queries: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    scale = 1 << _START_BITS
    initial_row = np.arange(targets.shape[1] + 1)
    gap_costs = initial_row * GAP_PENALTY * scale
    row = np.tile(initial_row, (len(queries), 1))
    best = row.copy()
    for word in queries.T:
        match_scores = np.where(
            targets == word[:, None], MATCH_SCORE * scale, -MISMATCH_PENALTY * scale
        )
        row[:, 1:] = np.maximum(
            np.maximum(row[:, :-1] + match_scores, row[:, 1:] - GAP_PENALTY * scale),
            initial_row[1:],
        )
        # With a linear gap penalty, the dependency on the left cell reduces to a running maximum.
        row = np.maximum.accumulate(row + gap_costs, axis=1) - gap_costs
        np.maximum(best, row, out=best)
    end = (best >> _START_BITS).argmax(axis=1)
    score, start = np.divmod(best[np.arange(len(best)), end], scale)
    return score, start, end
