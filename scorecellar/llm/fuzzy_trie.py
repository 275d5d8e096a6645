"""Fuzzy matching of lexicon terms against large batches of words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

from scorecellar.llm.arrays import parent_indices, concat_ranges

# Automaton states are stored as the bits of a 32-bit integer, which limits the term length.
MAX_TERM_LENGTH = 24
_MAX_POSITION = 30

MASKED = 0


@dataclass(frozen=True)
class Term:
    """A lowercase term and its maximum edit distance. A ``stem`` matches as a prefix."""

    text: str
    stem: bool = False
    edits: int = 0


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    most_edits: int = 0


class TermTrie:
    """A trie of terms, searched by intersecting it with each word's Levenshtein automaton.

    The automata of all words traverse the trie together. Each keeps one bitset per edit count,
    marking the word positions reachable from the current trie path. An automaton is pruned from a
    branch as soon as its bitsets are empty, so few words get past the first levels.
    """

    def __init__(self, terms: Sequence[Term]):
        self.terms, self._root = list(terms), _Node()
        for term_id, term in enumerate(self.terms):
            if not 0 <= term.edits < len(term.text) <= _MAX_POSITION - term.edits:
                raise ValueError(f"cannot search for {term}")
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(ord(char), _Node()))
            path[-1].terms.append(term_id)
            for node in path:
                node.most_edits = max(node.most_edits, term.edits)

    def matches(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return all matches as a 3 x N array of word index, term index and edit distance.

        Words are given as concatenated ``code_points`` and their ``lengths``. ``MASKED`` is a
        wildcard that matches any character.
        """
        char_word_ids = parent_indices(lengths)
        position = concat_ranges(1, lengths)
        char_bits = ((position <= _MAX_POSITION) << (position & 31)).astype(np.uint32)
        word_mask = ((2 << np.minimum(lengths, _MAX_POSITION)) - 1).astype(np.uint32)
        end_mask = ((lengths <= _MAX_POSITION) << (lengths & 31)).astype(np.uint32)

        @lru_cache(maxsize=64)
        def get_match_mask(code_point: int) -> np.ndarray:
            mask = np.zeros(len(lengths), np.uint32)
            indices = np.flatnonzero(
                (code_points == code_point) | (code_points == MASKED)
            )
            np.add.at(mask, char_word_ids[indices], char_bits[indices])
            return mask

        def traverse(
            node: _Node, word_ids: np.ndarray, states: np.ndarray
        ) -> Iterator[np.ndarray]:
            for term_id in node.terms:
                term = self.terms[term_id]
                accept_mask = (word_mask if term.stem else end_mask)[word_ids]
                accepts = states[: term.edits + 1] & accept_mask != 0
                matched_ids = word_ids[accepts[-1]]
                distance = accepts[:, accepts[-1]].argmax(axis=0)
                yield np.stack(
                    [matched_ids, np.full(len(matched_ids), term_id), distance]
                )
            for code_point, child in node.children.items():
                next_states = _advance_states(
                    states[: child.most_edits + 1], get_match_mask(code_point)[word_ids]
                )
                active = np.flatnonzero(next_states[-1] & word_mask[word_ids])
                if len(active):
                    yield from traverse(
                        child, word_ids[active], next_states.take(active, axis=1)
                    )

        initial_states = (
            2 << np.arange(self._root.most_edits + 1, dtype=np.uint32)
        ) - 1
        results = traverse(
            self._root, np.arange(len(lengths)), initial_states[:, None] & word_mask
        )
        return np.hstack([np.empty((3, 0), np.int64), *results])


def _advance_states(states: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
    """Advance the automata by one term character, whose word positions are in ``match_mask``."""
    next_states = states << 1 & match_mask
    for edits in range(1, len(states)):
        prev_level = states[edits - 1]
        next_states[edits] |= prev_level | (prev_level | next_states[edits - 1]) << 1
    return next_states
