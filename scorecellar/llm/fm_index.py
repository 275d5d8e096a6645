"""Bidirectional FM-index over a word list, with vectorized batch search.

The words are concatenated, with a delimiter before and after each. A pattern is represented by two
suffix array intervals, one for that text and one for its reverse. Keeping them synchronized lets
the pattern be extended in either direction (Lam et al. 2009), so a search can match one part of a
word exactly, switch direction, and allow a single edit in the other part (Kucherov et al. 2016).
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from scorecellar.llm.arrays import offsets, parent_indices, concat_ranges

DELIMITER = 0
LEFT, RIGHT = -1, 1


class _Matches(NamedTuple):
    """Partial matches, each with a query index, next text position and occurrence count.

    These are ``search``, ``cursor`` and ``size`` respectively. ``ahead`` is the start of the
    interval for the current search direction, and ``behind`` is the start of the opposite one.
    """

    search: np.ndarray
    cursor: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    size: np.ndarray

    def where(self, condition: np.ndarray) -> Self:
        indices = np.flatnonzero(condition)
        return _Matches(*(field[indices] for field in self))


class WordIndex:
    """Index of distinct, non-empty words, built from their concatenated code points and lengths."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self._starts = offsets(lengths + 1)[:-1] + 1
        self._lengths = lengths
        self._text = np.full(len(letters) + len(lengths) + 1, DELIMITER, np.int32)
        self._text[concat_ranges(self._starts, lengths)] = np.cumsum(
            np.bincount(letters) > 0
        )[letters]
        word_ids = np.append(parent_indices(lengths + 1), 0)
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(self._text, word_ids),
            RIGHT: _BurrowsWheelerTransform(self._text[::-1], word_ids[::-1]),
        }

    def one_edit_away(
        self, word_ids: np.ndarray, start: np.ndarray, stop: np.ndarray, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of ``word_ids`` with the words one insertion, deletion or substitution away.

        Only pairs whose first difference falls in [``start``, ``stop``) are yielded, each once.
        The characters on one side of that window are matched exactly, then the window is scanned in
        ``direction``. A window scanned to the right may include the position just past the word.
        """
        text, start, stop = (
            self._text,
            self._starts[word_ids] + start,
            self._starts[word_ids] + stop,
        )
        scan_start = start if direction == RIGHT else stop - 1
        zeros = np.zeros(len(word_ids), np.int32)
        initial = _Matches(
            np.arange(len(word_ids)),
            scan_start - direction,
            zeros,
            zeros,
            zeros + len(text),
        )
        anchored = self._to_delimiter(initial, -direction)
        exact = _Matches(
            anchored.search,
            scan_start[anchored.search],
            anchored.behind,
            anchored.ahead,
            anchored.size,
        )

        def in_window(matches: _Matches, positions: np.ndarray) -> np.ndarray:
            return (start[matches.search] <= positions) & (
                positions < stop[matches.search]
            )

        while len(exact.search):
            extended, symbol = self._extend(exact, direction)
            read_pos = extended.cursor - direction
            # Insertions go before insert_pos. An inserted or deleted character must be the last in
            # its run of equal characters; otherwise several edits would produce the same word.
            insert_pos = read_pos + (direction == LEFT)
            delete_pos = exact.cursor
            is_substitution = (
                in_window(extended, read_pos)
                & (symbol != text[read_pos])
                & (text[read_pos] != DELIMITER)
            )
            is_insertion = in_window(extended, insert_pos) & (
                symbol != text[insert_pos]
            )
            ends_run = (text[delete_pos] != DELIMITER) & (
                text[delete_pos] != text.take(delete_pos + 1, mode="clip")
            )
            is_deletion = (
                in_window(exact, delete_pos)
                & ends_run
                & (self._lengths[word_ids[exact.search]] > 1)
            )
            edited = _concat_matches(
                extended.where(is_substitution & (symbol != DELIMITER)),
                extended._replace(cursor=read_pos).where(
                    is_insertion & (symbol != DELIMITER)
                ),
                exact._replace(cursor=delete_pos + direction).where(is_deletion),
            )
            completed = self._to_delimiter(edited, direction)
            yield word_ids[completed.search], self._transforms[direction].word_at[
                completed.ahead
            ]

            can_edit = in_window(extended, extended.cursor + (direction == LEFT))
            exact = extended.where(
                (symbol == text[read_pos]) & (symbol != DELIMITER) & can_edit
            )

    def _to_delimiter(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches exactly through their word's delimiter, dropping any that mismatch."""
        completed = [matches.where(np.zeros(0, bool))]
        while len(matches.search):
            matches, symbol = self._extend(
                matches, direction, self._text[matches.cursor]
            )
            completed.append(matches.where(symbol == DELIMITER))
            matches = matches.where(symbol != DELIMITER)
        return _concat_matches(*completed)

    def _extend(
        self, matches: _Matches, direction: int, wanted: np.ndarray | None = None
    ) -> tuple[_Matches, np.ndarray]:
        """Extend each pattern by its ``wanted`` symbol, or by every adjacent symbol if None."""
        extensions = self._transforms[direction].preceded(
            matches.ahead, matches.size, wanted
        )
        parent, symbol, ahead, size, n_smaller = extensions
        query_idx = matches.search[parent]
        cursor = matches.cursor[parent] + direction
        return (
            _Matches(
                query_idx, cursor, ahead, matches.behind[parent] + n_smaller, size
            ),
            symbol,
        )


class _BurrowsWheelerTransform:
    """Burrows-Wheeler transform of a text, stored as a wavelet matrix to support any alphabet.

    ``word_at`` holds the id of the word that follows each delimiter in the transform.
    """

    def __init__(self, text: np.ndarray, word_ids: np.ndarray):
        suffix_array = build_suffix_array(text)
        symbols = text[suffix_array - 1]
        self.word_at = word_ids[suffix_array[symbols == DELIMITER]]
        self._zeros = {}
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._zeros[bit] = offsets(is_zero).astype(np.int32)
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Equal symbols are now contiguous, but the runs are not in sorted order.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._to_rank = offsets(np.bincount(text)).astype(np.int32)
        self._to_rank[symbols[run_starts]] -= run_starts

    def preceded(
        self, low: np.ndarray, size: np.ndarray, wanted: np.ndarray | None
    ) -> tuple:
        """Run one backward search step from the given suffix array intervals.

        For each extended pattern that occurs, return the parent interval's index, the new symbol,
        the new interval's start and size, and the number of suffixes preceded by a smaller symbol.
        """
        parent, high = np.arange(len(low)), low + size
        symbol, n_smaller = np.zeros((2, len(low)), np.int32)
        for bit, zeros in self._zeros.items():
            if wanted is None:
                is_one = np.repeat([False, True], len(parent))
                parent, low, high, symbol, n_smaller = (
                    np.tile(field, 2)
                    for field in (parent, low, high, symbol, n_smaller)
                )
            else:
                is_one = wanted[parent] >> bit & 1 == 1
            zeros_low, zeros_high = zeros[low], zeros[high]
            low = np.where(is_one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(is_one, zeros[-1] + high - zeros_high, zeros_high)
            fields = (
                parent,
                low,
                high,
                2 * symbol + is_one,
                n_smaller + is_one * (zeros_high - zeros_low),
            )
            non_empty = np.flatnonzero(low < high)
            parent, low, high, symbol, n_smaller = (
                field[non_empty] for field in fields
            )
        return parent, symbol, low + self._to_rank[symbol], high - low, n_smaller


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a delimiter-terminated text using prefix doubling.

    Delimiters are ranked by position, so comparisons never run past the end of a word.
    """
    is_delimiter = text == DELIMITER
    rank = np.where(is_delimiter, np.cumsum(is_delimiter), is_delimiter.sum() + text)
    prefix_length = 1
    while True:
        keys = rank * (rank.max() + 1) + np.roll(rank, -prefix_length)
        order = keys.argsort()
        rank[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        if rank[order[-1]] == len(text):
            return order
        prefix_length *= 2


def _concat_matches(*matches: _Matches) -> _Matches:
    return _Matches(*map(np.concatenate, zip(*matches)))
