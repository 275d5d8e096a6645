"""The Viterbi algorithm for many sequences at once, where every change of label costs the same."""

from itertools import pairwise

import numpy as np

from scorecellar.llm.arrays import offsets, ranges

# Long sequences are swept in pieces of this many items, side by side.
_PIECE = 256


def best_spans(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    carried: np.ndarray | float = 0,
    last_label: int | None = None,
) -> np.ndarray:
    """The rows start, end and label of the runs of each sequence's best labelling, in order.

    ``scores[label, item]`` covers sequences of the given lengths, end to end. A labelling earns the
    scores of its labels, less ``penalty`` for each change. Ties go to no change, then to the lowest
    label. For a window of a longer sequence, give the last column of :func:`forward` for the window
    before it, and the ``last_label`` that the window after it needs.
    """
    behind = forward(scores, lengths, penalty, carried)
    bounds = offsets(lengths)
    first = bounds[:-1][lengths > 0]
    end = bounds[1:][lengths > 0]

    # The best path to a label changes to it wherever the label had fallen too far behind.
    entered = np.roll(behind < -penalty, 1, axis=1)
    entered[:, first] = True
    since = np.maximum.accumulate(
        entered * np.arange(bounds[-1], dtype=np.int32), axis=1
    )

    spans = [np.empty((3, 0), np.int64)]
    while len(end):
        label = behind[:, end - 1].argmax(axis=0)
        if last_label is not None and len(spans) == 1:
            label[:] = last_label
        start = since[label, end - 1]
        spans.append(np.stack([start, end, label]))
        first, end = first[start > first], start[start > first]
    found = np.hstack(spans)
    return found[:, np.argsort(found[0])]


def forward(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    carried: np.ndarray | float = 0,
) -> np.ndarray:
    """How far the best path to each label and item is behind the best path to that item.

    Every piece is first swept from a guess, and again whenever the piece before it ends otherwise.
    No label falls back by more than the penalty, so a guess is soon forgotten.
    """
    counts = -(-lengths // _PIECE)
    within = ranges(0, counts) * _PIECE
    starts = offsets(lengths)[:-1].repeat(counts) + within
    sizes = np.minimum(lengths.repeat(counts) - within, _PIECE)
    entries = np.full((len(scores), len(starts)), carried, scores.dtype)
    behind = np.empty_like(scores)
    stale = np.ones(len(starts), bool)
    while stale.any():
        items = ranges(starts[stale], sizes[stale])
        behind[:, items] = _sweep(
            scores[:, items], sizes[stale], penalty, entries[:, stale]
        )
        reached = np.where(
            within > 0, np.maximum(behind[:, starts - 1], -penalty), entries
        )
        entries, stale = reached, (reached != entries).any(axis=0)
    return behind


def _sweep(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, entries: np.ndarray
) -> np.ndarray:
    """The items are laid out by position, longest piece first, so that one step serves all."""
    longest_first = np.argsort(-lengths)
    position = ranges(0, lengths)
    steps = offsets(np.bincount(position))
    place = steps[position] + np.repeat(np.argsort(longest_first), lengths)
    packed = np.empty(scores.shape, scores.dtype)
    packed[:, place] = scores

    previous = entries[:, longest_first]
    for start, end in pairwise(steps.tolist()):
        current = packed[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return packed.take(place, axis=1)
