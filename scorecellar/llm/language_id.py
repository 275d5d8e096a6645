"""Language identification for texts that may change language.

A word's script narrows its candidates to the languages written in that script. Its hashed letter
n-grams score those, and a Viterbi pass with a penalty on switching turns the scores into spans.
A background model takes part like one more language, and gets the text that fits no learned one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.arrays import offsets, owners, scramble, to_lists
from scorecellar.llm.chunks import CHUNK_BYTES, as_bytes, flat_map_texts, text_function
from scorecellar.llm.rows import pack, unpack, with_fields
from scorecellar.llm.viterbi import best_spans, forward
from scorecellar.llm.words import Words, character_kinds, first_uses, windows
from scorecellar.runtime import collect_at_most, local_frame

UNDETERMINED = "und"

# Unicode scripts that are told apart. The letters of all others count as one more script.
SCRIPTS = (
    "Latin Cyrillic Greek Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali Gurmukhi "
    "Gujarati Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Han Hiragana "
    "Katakana Hangul"
).split()

# In natural logarithms of odds. One word cannot pay for a switch, so loan words make no span.
SWITCH_PENALTY = 15.0
MAX_WORD_EVIDENCE = 8.0

SAMPLE_PER_LANGUAGE = 4_000
MIN_SCORE = 0.6
BUCKETS = 2**17

# More values than this in ``lang`` are an error, since the model is broadcast.
MAX_LANGUAGES = 1000

_LETTER_CLASSES = (r"\p{L}", *(rf"[\p{{L}}&&\p{{{script}}}]" for script in SCRIPTS))
_SCRIPT_CODES = len(_LETTER_CLASSES) + 1
_MIN_SCRIPT_SHARE = 0.02
_IMPOSSIBLE = -1e4

# The share of n-grams expected to be new, in a learned language and in an unknown one.
_UNSEEN_SHARE = 0.01
_FOREIGN_SHARE = 0.2

_SPAN = "struct<start:long, end:long, lang:string>"
_IDENTIFIED = f"lang_pred string, score double, spans array<{_SPAN}>"


class _Spans(NamedTuple):
    """Runs of one ``label`` in each ``text``, with their ``letters`` and all labels' ``totals``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray
    letters: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Languages, commonest first, and their scripts.

    ``seen`` has each language's occupied n-gram buckets and their log probabilities. ``background``
    has those of all buckets for a blurred average language, which stands for any unknown one.
    """

    languages: tuple[str, ...]
    uses_script: np.ndarray
    seen: tuple[tuple[np.ndarray, np.ndarray], ...]
    background: np.ndarray

    def identify(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``spans`` of each language.

        Spans count code points from 0, and end before ``end``. The language with the most letters
        wins, and on ties the one with more training documents; the score is its share of the
        letters, times its probability on them. A span that the background explains best is ``und``
        and adds to no score, so a text in an unknown language gets the nearest one with score 0.

        A null text or one without letters is ``und`` with score 0, as is any text if no language
        was learned. A very long text is read in windows, with the same result.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = CHUNK_BYTES // (1 + len(self.languages) // 16)

        def work(texts: pa.Array) -> list:
            return shared.value.label(texts, switch_penalty, chunk_bytes)

        identify = text_function(docs.sparkSession, work, _IDENTIFIED, chunk_bytes)
        return with_fields(docs, identify("text"))

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """The rows, unchanged, that are clearly in one learned language."""
        identified = self.identify(pack(docs, text=F.col("text")))
        known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        return unpack(identified.where(known))

    def label(self, texts: pa.Array, penalty: float, window: int) -> list:
        """The columns that :meth:`identify` adds, for a chunk or for one text beyond ``window``."""
        n_texts = len(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return [[UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts]
        if (
            n_texts == 1
            and len(text := as_bytes(texts)[0].decode(errors="replace")) > window
        ):
            spans = self._spans_by_window(text, penalty, window)
        else:
            spans = self._spans(Words(texts), penalty)

        probability = 1 / np.exp(spans.totals.T - spans.totals.max(axis=1)).sum(axis=0)
        shares, totals = np.zeros((2, n_texts, len(names)))
        np.add.at(shares, (spans.text, spans.label), spans.letters * probability)
        np.add.at(totals, spans.text, spans.totals)
        letters = np.bincount(spans.text, spans.letters, n_texts)
        best_share = shares[:, :-1].max(axis=1)
        best = np.where(best_share[:, None] > 0, shares, totals)[:, :-1].argmax(axis=1)
        listed = [spans.start, spans.end, names.take(spans.label)]
        return [
            names.take(np.where(letters > 0, best, len(self.languages))),
            best_share / np.maximum(letters, 1),
            to_lists(
                pa.StructArray.from_arrays(listed, ["start", "end", "lang"]),
                np.bincount(spans.text, minlength=n_texts),
            ),
        ]

    def _spans(
        self,
        words: Words,
        penalty: float,
        carried: np.ndarray | float = 0,
        last: int | None = None,
    ) -> _Spans:
        lettered, scores = self._word_scores(words)
        owner = words.owner[lettered]
        start, end, label = best_spans(
            scores, np.bincount(owner), penalty, carried, last
        )
        origin = words.text_starts[owner[start]]
        return _Spans(
            owner[start],
            words.starts[lettered[start]] - origin,
            words.ends[lettered[end - 1]] - origin,
            label,
            np.add.reduceat(words.lengths[lettered], start),
            np.add.reduceat(scores, start, axis=1, dtype=np.float64).T,
        )

    def _spans_by_window(self, text: str, penalty: float, size: int) -> _Spans:
        """Carry the Viterbi state forward through the windows, and then trace the path back."""
        pieces = list(windows(text, size))
        states = [np.zeros((len(self.languages) + 1, 1))]
        for piece in pieces[:-1]:
            lettered, scores = self._word_scores(Words(pa.array([text[piece]])))
            behind = forward(scores, np.array([len(lettered)]), penalty, states[-1])
            states.append(behind[:, -1:].copy() if len(lettered) else states[-1])

        found, last_label = [], None
        for piece, state in zip(reversed(pieces), reversed(states)):
            own = self._spans(
                Words(pa.array([text[piece]])), penalty, state, last_label
            )
            found.append(
                own._replace(start=own.start + piece.start, end=own.end + piece.start)
            )
            if len(own.label):
                last_label = (
                    own.label[0] if state[own.label[0], 0] >= -penalty else None
                )

        spans = _Spans(*map(np.concatenate, zip(*reversed(found))))
        first = np.flatnonzero(np.diff(spans.label, prepend=-1))
        last = np.flatnonzero(np.diff(spans.label, append=-1))
        sums = (
            np.add.reduceat(field, first) for field in (spans.letters, spans.totals)
        )
        edges = spans.start[first], spans.end[last]
        return _Spans(spans.text[first], *edges, spans.label[first], *sums)

    def _word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words with letters, and each label's log odds against the word's best label."""
        features = _Features(words)
        places = words.vocabulary[1]
        sums = [
            np.bincount(features.word, row[features.bucket]) for row in self._rows()
        ]
        candidate = np.vstack([self.uses_script, np.ones(_SCRIPT_CODES, bool)])[
            :, features.scripts
        ]
        # Every letter is in three n-grams, so their sum overstates the evidence threefold.
        scores = np.where(candidate, np.array(sums, np.float32) / 3, -np.inf)
        scores = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
        lettered = np.flatnonzero(features.scripts[places])
        return lettered, np.where(candidate, scores, _IMPOSSIBLE).take(
            places[lettered], axis=1
        )

    def _rows(self) -> Iterator[np.ndarray]:
        """The log probabilities of all buckets, for one label at a time."""
        for buckets, log_probabilities in self.seen:
            row = np.full(BUCKETS, _smoothed(0.0, _UNSEEN_SHARE))
            row[buckets] = log_probabilities
            yield row
        yield self.background


def fit_languages(
    docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_per_language`` documents of each language.

    Rows without a language are ignored, and a repeated row counts each time. Counting is
    distributed, and reads a very long text in windows. Only the model is collected, at most a
    megabyte for each of ``MAX_LANGUAGES``.
    """
    labelled = docs.where(F.isnotnull("lang"))
    by_size = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sizes = collect_at_most(by_size, MAX_LANGUAGES, "languages")
    rates = [
        (name, number, sample_per_language / n)
        for number, (name, n) in enumerate(sizes)
    ]
    plan = local_frame(
        docs.sparkSession, rates, "lang string, language int, rate double"
    )

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(plan), "lang")
    sample = rows.where(draw < F.col("rate")).select("language", "text")
    counted = flat_map_texts(sample, _count, "cell long, count double")
    summed = (
        counted.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    language, place = np.divmod(summed["cell"].to_numpy(), BUCKETS + _SCRIPT_CODES)

    seen = []
    average = np.zeros(BUCKETS)
    scripts = np.zeros((len(sizes), _SCRIPT_CODES))
    for number, (start, stop) in enumerate(
        pairwise(language.searchsorted(range(len(sizes) + 1)))
    ):
        counts = np.zeros(BUCKETS + _SCRIPT_CODES)
        counts[place[start:stop]] = summed["count"][start:stop].to_numpy()
        grams, scripts[number] = (
            own / max(own.sum(), 1) for own in np.split(counts, [BUCKETS])
        )
        buckets = np.flatnonzero(grams).astype(np.int32)
        seen.append((buckets, _smoothed(grams[buckets], _UNSEEN_SHARE)))
        average += grams / len(sizes)
    names = tuple(name for name, _ in sizes)
    background = _smoothed(average, _FOREIGN_SHARE)
    return LanguageModel(names, scripts >= _MIN_SCRIPT_SHARE, tuple(seen), background)


def _smoothed(shares: np.ndarray | float, unseen: float) -> np.ndarray:
    """Log probabilities that leave the share ``unseen`` to all buckets alike."""
    return np.log((1 - unseen) * shares + unseen / BUCKETS).astype(np.float32)


class _Features:
    """For a chunk's distinct words, the script (0: no letter) and the buckets of their features.

    The features are the word itself, and its letters, pairs and triples, padded at both ends.
    """

    def __init__(self, words: Words):
        examples = words.vocabulary[0]
        lengths = words.lengths[examples]
        letters = words.letters(examples)
        bounds = offsets(lengths)
        word = owners(lengths)
        self.scripts = np.zeros(len(examples), np.uint8)
        np.maximum.at(self.scripts, word, character_kinds(_LETTER_CLASSES)[letters])

        singles = letters.astype(np.uint64)
        before = np.roll(singles, 1) + 1
        after = np.roll(singles, -1) + 1
        before[bounds[:-1]] = after[bounds[1:] - 1] = 1
        pairs = singles | before << 21
        features = np.concatenate(
            [singles, pairs, pairs | after << 42, words.hashes[examples]]
        )
        self.bucket = ((scramble(features) >> 32) * BUCKETS >> 32).view(np.int64)
        self.word = np.concatenate([word, word, word, np.arange(len(examples))])


def _count(chunk: pa.RecordBatch, window: int = CHUNK_BYTES) -> list[np.ndarray]:
    """Counts of each language's n-grams and scripts. A word counts once in a text."""
    cells, counts = [], []
    language_of_text = chunk["language"].to_numpy()
    for language in np.unique(language_of_text).tolist():
        row = np.zeros(BUCKETS + _SCRIPT_CODES)
        for words in first_uses(
            chunk["text"].filter(language_of_text == language), window=window
        ):
            features = _Features(words)
            uses = np.bincount(words.once_per_text()[1]) * (features.scripts > 0)
            row[:BUCKETS] += np.bincount(features.bucket, uses[features.word], BUCKETS)
            row[BUCKETS:] += np.bincount(features.scripts, uses, _SCRIPT_CODES)
        cells.append(language * len(row) + np.flatnonzero(row))
        counts.append(row[row > 0])
    return [np.concatenate(cells), np.concatenate(counts)]
