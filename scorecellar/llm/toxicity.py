"""Lexicon-based toxicity scoring that tolerates misspellings and separates quotation from abuse.

Distinct words are fuzzy-matched against a trie of terms using Levenshtein automata. Each hit is
weighted by its term's strength, discounted per edit and multiplied by a context factor based on the
surrounding words and punctuation. Logistic regression maps a document's hits to a probability. The
terms, context factors and regression weights are learned from labelled documents.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.arrays import sigmoid
from scorecellar.llm.chunks import CHUNK_BYTES, to_utf8_bytes, make_text_udf
from scorecellar.llm.fuzzy_trie import Term, TermTrie
from scorecellar.llm.rows import with_struct_fields
from scorecellar.llm.toxic_terms import (
    is_unspaced_script,
    learn_terms,
    extract_candidate_spans,
    make_default_term,
)
from scorecellar.llm.training import sample_labelled_docs
from scorecellar.llm.words import TokenizedTexts
from scorecellar.runtime import pin

MAX_TRAINING_ROWS = 20_000

# Reported-speech and second-person cue words in English, German, French, Spanish and Chinese.
REPORTING_WORDS = frozenset(
    "said says wrote called calls calling quoted word words term insult slur "
    "sagte schrieb nannte wort beleidigung dit écrit traité mot insulte "
    "dijo escribió llamó palabra insulto 说 称 词".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine bist tu toi vous tú eres usted 你 您".split()
)

# Maximum distance from a hit for cue words and for enclosing quotation marks.
CUE_WINDOW_WORDS = 4
QUOTE_WINDOW_CHARACTERS = 160
_WINDOW_MARGIN = 4 * QUOTE_WINDOW_CHARACTERS

# Multiplier applied to a hit's strength per edit, or once if the word is masked.
DECAY_PER_EDIT = 0.85

# Bit flags for a hit's context cues, and their default factors before calibration.
QUOTED, REPORTED, ADDRESSED = 1, 2, 4
DEFAULT_CUE_FACTORS = (0.1, 0.3, 1.3)
_NUM_CUE_COMBINATIONS = 2 ** len(DEFAULT_CUE_FACTORS)

# Log odds ratio assigned to seed terms, which are supplied rather than learned.
SEED_STRENGTH = 7.0

# Tolerated false positive rate on clean documents for the fuzzy matches of a single term.
_CHANCE_HIT_RATE = 2e-4

_OPENING_QUOTE_PATTERN = re.compile(
    r"""((?<!\w)["'„‘](?!\s)|“(?!\s)|[«「])([^"'“”‘’«»「」\n]|\b['’]\b)*\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""[^\n]*?(?:(?<!\s)["'“’](?!\w)|[”»」])""")

_HIT_TYPE = (
    "struct<start:long, end:long, word:string, term:string, edits:int,"
    " strength:double, cues:int, context:double>"
)
_SCORE_SCHEMA = f"score double, evidence array<double>, hits array<{_HIT_TYPE}>"


class _Hit(NamedTuple):
    start: int
    end: int
    word: str
    term: str
    edits: int
    strength: float
    cues: int


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of similar but harmless words, and fitted parameters."""

    strengths: dict[Term, float]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(
        default_factory=lambda: _fit_logistic_regression(np.empty((0, 2)), np.empty(0))
    )
    cue_factors: tuple[float, ...] = DEFAULT_CUE_FACTORS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, the lexicon ``hits`` and the ``evidence`` feature vector.

        A hit's ``start`` and ``end`` are zero-based code point offsets, its ``term`` ends in ``*``
        if it is a stem, and ``context`` is the factor for its ``cues``. Null and empty texts have
        no hits and get the baseline score. Very long texts are processed in overlapping windows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.rate(texts),
            _SCORE_SCHEMA,
        )
        return with_struct_fields(docs, score_udf("text"))

    def rate(self, texts: pa.Array, window: int = CHUNK_BYTES) -> list:
        """Compute the :meth:`score` columns for a chunk, or for one text longer than ``window``."""
        if (
            len(texts) == 1
            and len(full_text := to_utf8_bytes(texts)[0].decode(errors="replace"))
            > window
        ):
            indexed_hits = self._find_hits_by_window(full_text, window)
        else:
            indexed_hits = self._find_hits(TokenizedTexts(texts))
        hits = [[] for _ in texts]
        context_factors = _compute_context_factors(self.cue_factors)
        max_strength, total_strength = np.zeros((2, len(texts), len(context_factors)))
        for text_idx, hit in indexed_hits:
            hits[text_idx].append(
                hit._asdict() | {"context": context_factors[hit.cues]}
            )
            max_strength[text_idx, hit.cues] = max(
                max_strength[text_idx, hit.cues], hit.strength
            )
            total_strength[text_idx, hit.cues] += hit.strength
        features = _build_features(max_strength, total_strength, self.cue_factors)
        return [
            sigmoid(self.weights[0] + features @ self.weights[1:]),
            features.tolist(),
            hits,
        ]

    def calibrated(self, sample: DataFrame) -> Self:
        """Fit the cue factors and logistic regression weights to ``sample`` (``text``, ``label``).

        The factors are tuned by coordinate descent with a decreasing step size. Their logs have a
        unit-variance normal prior around the defaults, so a cue absent from the sample keeps its
        default factor.
        """

        def aggregate_by_cues(merge: Callable[[Column, Column], Column]) -> Column:
            def aggregate_strengths(cues: Column) -> Column:
                hit_strengths = F.filter("hits", lambda hit: hit.cues == cues).strength
                return F.aggregate(
                    hit_strengths, F.lit(0.0), lambda acc, x: merge(acc, x)
                )

            return F.transform(
                F.sequence(F.lit(0), F.lit(_NUM_CUE_COMBINATIONS - 1)),
                aggregate_strengths,
            )

        scored_df = self.score(sample).select(
            "label", aggregate_by_cues(F.greatest), aggregate_by_cues(F.try_add)
        )
        labels, *aggregates = scored_df.toArrow().columns
        max_strength, total_strength = (
            np.reshape(column.to_pylist(), (-1, _NUM_CUE_COMBINATIONS))
            for column in aggregates
        )
        labels = labels.to_numpy()

        def fit_with_shifts(log_shifts: np.ndarray) -> tuple[float, Self]:
            factors = tuple((DEFAULT_CUE_FACTORS * np.exp(log_shifts)).tolist())
            features = _build_features(max_strength, total_strength, factors)
            weights = _fit_logistic_regression(features, labels)
            log_losses = np.logaddexp(
                0, (1 - 2 * labels) * (weights[0] + features @ weights[1:])
            )
            cost = round(log_losses.sum() + log_shifts @ log_shifts / 2, 4)
            return cost, replace(self, weights=weights, cue_factors=factors)

        log_shifts = np.zeros(len(DEFAULT_CUE_FACTORS))
        for step_size, direction in product(
            (2, 1, 1, 0.5, 0.25), np.eye(len(log_shifts))
        ):
            candidates = (
                log_shifts + sign * step_size * direction for sign in (0, -1, 1)
            )
            log_shifts = min(
                candidates, key=lambda candidate: fit_with_shifts(candidate)[0]
            )
        return fit_with_shifts(log_shifts)[1]

    def without_lookalikes(self, sample: DataFrame) -> Self:
        """Suppress false positive fuzzy matches found in ``sample`` (``text``, ``label``).

        A fuzzy match that occurs mostly in clean documents is allowlisted as harmless. Singletons
        estimate the rate of unseen false positives; if it is too high, the term's maximum edit
        distance is reduced.
        """
        fuzzy_hits_df = (
            self.score(sample)
            .select("label", F.inline("hits"))
            .where(F.col("edits") > 0)
        )
        hit_stats_df = fuzzy_hits_df.groupBy("word", "term", "edits").agg(
            F.count("*").alias("n"), F.avg("label")
        )
        false_positives_df = pin(hit_stats_df.where(F.col("avg(label)") < 0.5))
        singleton_counts_df = (
            false_positives_df.where(F.col("n") == 1).groupBy("term", "edits").count()
        )
        noisy_terms_df = singleton_counts_df.where(
            F.col("count") > _CHANCE_HIT_RATE * sample.count()
        )
        max_edits_by_term = dict(
            noisy_terms_df.groupBy("term").agg(F.min("edits") - 1).collect()
        )
        harmless = frozenset(
            false_positives_df.select("word").toArrow()["word"].to_pylist()
        )
        strengths = {
            replace(
                term, edits=max_edits_by_term.get(_format_term(term), term.edits)
            ): strength
            for term, strength in self.strengths.items()
        }
        return replace(self, strengths=strengths, harmless=harmless)

    def _find_hits_by_window(
        self, text: str, window_size: int
    ) -> Iterator[tuple[int, _Hit]]:
        for start in range(0, len(text), window_size):
            offset = max(start - _WINDOW_MARGIN, 0)
            words = TokenizedTexts(
                pa.array([text[offset : start + window_size + _WINDOW_MARGIN]])
            )
            for _, hit in self._find_hits(words):
                if start <= offset + hit.start < start + window_size:
                    yield 0, hit._replace(
                        start=offset + hit.start, end=offset + hit.end
                    )

    def _find_hits(self, words: TokenizedTexts) -> Iterator[tuple[int, _Hit]]:
        """Yield non-overlapping hits, each with the index of its text.

        A word matches the term with the lowest edit distance, with ties broken by strength. A
        masked word must have at least two unmasked letters and no other edits.
        """
        trie = TermTrie(sorted(self.strengths, key=self.strengths.get, reverse=True))
        max_span_length = max(
            (len(t.text) + t.edits for t in trie.terms if is_unspaced_script(t.text)),
            default=1,
        )
        spans = extract_candidate_spans(words, max_span_length, masked=True)
        span_indices, vocab_ids = spans.vocabulary
        matches = trie.matches(spans.letters(span_indices), spans.lengths[span_indices])
        best_matches = {}
        for vocab_id, term_idx, edits in matches[:, np.lexsort(matches)].T.tolist():
            term = trie.terms[term_idx]
            spelling = spans.spell(span_indices[vocab_id]).replace("\0", "*")
            spelling = (
                spelling[: len(term.text)] if is_unspaced_script(spelling) else spelling
            )
            num_masked = spelling[: len(term.text)].count("*")
            is_plausible = "*" not in spelling or (
                not edits and num_masked <= len(term.text) - 2
            )
            if is_plausible and spelling not in self.harmless:
                strength = self.strengths[term] * DECAY_PER_EDIT ** max(
                    edits, num_masked > 0
                )
                best_matches.setdefault(
                    vocab_id, (spelling, _format_term(term), edits, strength)
                )

        last_hit_end = 0
        for span_idx in np.flatnonzero(np.isin(vocab_ids, list(best_matches))).tolist():
            text_idx = spans.owner[span_idx]
            start = int(spans.starts[span_idx])
            match = best_matches[vocab_ids[span_idx]]
            if start >= last_hit_end:
                last_hit_end = start + len(match[0])
                text_offset = int(words.text_starts[text_idx])
                cues = _detect_context_cues(words, text_idx, start, last_hit_end)
                yield text_idx, _Hit(
                    start - text_offset, last_hit_end - text_offset, *match, cues
                )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    seed_terms: Iterable[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Learn the lexicon and all weights from at most ``max_training_rows`` labelled documents.

    ``seed_terms`` are known abusive terms; a trailing ``*`` denotes a stem. Training rows are
    deduplicated by text and label. If there are no seeds and either class is missing, the lexicon
    is empty and all texts get the same score.
    """
    labelled_df = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, label, max_training_rows
    )
    sample = pin(labelled_df.select("text", "label").distinct())
    seeds = {
        make_default_term(t.rstrip("*"), t.endswith("*")): SEED_STRENGTH
        for t in seed_terms
    }
    return (
        ToxicityModel(seeds | learn_terms(sample))
        .without_lookalikes(sample)
        .calibrated(sample)
    )


def _format_term(term: Term) -> str:
    return f"{term.text}*" if term.stem else term.text


def _detect_context_cues(
    words: TokenizedTexts, text_idx: int, start: int, end: int
) -> int:
    """Return a hit's cue bitmask. ``ADDRESSED`` overrides ``REPORTED`` so direct abuse counts."""
    context_start = max(start - QUOTE_WINDOW_CHARACTERS, 0)
    context_end = end + QUOTE_WINDOW_CHARACTERS
    context_first, hit_first, hit_stop, context_stop = words.starts.searchsorted(
        [context_start, start, end, context_end]
    )
    window = range(
        max(hit_first - CUE_WINDOW_WORDS, context_first, words.first[text_idx]),
        min(hit_stop + CUE_WINDOW_WORDS, context_stop, words.first[text_idx + 1]),
    )
    context_words = {words.spell(word_idx) for word_idx in window}
    opening_quote = _OPENING_QUOTE_PATTERN.search(words.text, context_start, start)
    quoted_flag = (
        QUOTED
        if opening_quote and _CLOSING_QUOTE_PATTERN.match(words.text, end, context_end)
        else 0
    )
    if context_words & SECOND_PERSON_WORDS:
        return quoted_flag | ADDRESSED
    return quoted_flag | REPORTED if context_words & REPORTING_WORDS else quoted_flag


def _compute_context_factors(cue_factors: tuple[float, ...]) -> np.ndarray:
    """Return the combined factor for each cue bitmask."""
    has_cue = (
        np.arange(_NUM_CUE_COMBINATIONS)[:, None] & (QUOTED, REPORTED, ADDRESSED) > 0
    )
    return np.where(has_cue, cue_factors, 1).prod(axis=1)


def _build_features(
    max_strength: np.ndarray, total_strength: np.ndarray, cue_factors: tuple
) -> np.ndarray:
    """Build regression features from each text's maximum and total hit strength per cue bitmask."""
    scale = _compute_context_factors(cue_factors) / SEED_STRENGTH
    return np.stack(
        [(max_strength * scale).max(axis=1), np.log1p(total_strength @ scale)], axis=1
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return the weights, intercept first.

    Two pseudo-observations act as a prior: a clean document with no hits and a toxic one with one.
    """
    augmented_features = np.vstack([features, [[0, 0], [1, np.log(2)]]])
    design = np.insert(augmented_features, 0, 1, axis=1)
    labels = np.append(labels, [0, 1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    # Round for reproducibility: the last digits depend on row order.
    return weights.round(6)
