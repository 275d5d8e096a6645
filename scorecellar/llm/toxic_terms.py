"""Learn a lexicon of abusive words and stems from labelled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorecellar.llm.chunks import CHUNK_BYTES, flat_map_texts_streaming
from scorecellar.llm.fuzzy_trie import MAX_TERM_LENGTH, Term
from scorecellar.llm.words import (
    UNSPACED_SCRIPTS,
    TokenizedTexts,
    characters,
    iter_words_for_distinct_counts,
)
from scorecellar.runtime import pin, pin_with_metrics

# The minimum does not apply to scripts without spaces, where a stem may be a single character.
MIN_STEM_LENGTH = 3
MAX_STEM_LENGTH = 8
MIN_PRECISION = 0.75

# A term must occur in this many toxic documents not already covered by higher-ranked terms. This
# excludes the harmless words of a heavily duplicated toxic document.
MIN_SUPPORT = 2
MATCHES_FOR_COVERAGE = 3

# Discount stem scores so that a stem outranks a whole word only with clearly stronger evidence.
_STEM_DISCOUNT = 0.9

# Sentinel key for the row holding total word counts.
_ALL_WORDS_KEY = 0

# Masking characters: up to three in a row within a word may each replace a letter.
_MASK_CHAR_PATTERN = r"[*@$!#%]"


def make_default_term(text: str, stem: bool = False) -> Term:
    """Build a term whose maximum edit distance depends on its length.

    Stems allow fewer edits because they match any suffix. Overlong words are truncated and treated
    as stems. In scripts without spaces, every term is a stem.
    """
    if len(text) > MAX_TERM_LENGTH or is_unspaced_script(text):
        text, stem = text[:MAX_TERM_LENGTH], True
    max_edits = len(text) // 6 if stem else len(text) // 4
    return Term(text.lower(), stem, min(max_edits, 2))


def is_unspaced_script(text: str) -> bool:
    return bool(text) and characters(UNSPACED_SCRIPTS)[ord(text[0])]


def extract_candidate_spans(
    words: TokenizedTexts, max_span_length: int = MAX_STEM_LENGTH, masked: bool = False
) -> TokenizedTexts:
    """Return the text spans that a term may match.

    Each word is a span. In scripts without spaces, a span of up to ``max_span_length`` characters
    starts at every character. With ``masked``, words separated only by masking characters also
    form a single merged span.
    """
    starts, ends = words.starts, words.ends.copy()
    unspaced_indices = np.flatnonzero(
        characters(UNSPACED_SCRIPTS)[words.points[starts]]
    )
    last_in_run = np.flatnonzero(np.diff(starts[unspaced_indices], append=-1) != 1)
    run_ends = ends[unspaced_indices[last_in_run]].repeat(
        np.diff(last_in_run, prepend=-1)
    )
    ends[unspaced_indices] = np.minimum(
        run_ends, starts[unspaced_indices] + max_span_length
    )
    if masked:
        gap_first = words.ends[:-1]
        gap_last = starts[1:] - 1
        gap_chars = words.points[
            np.stack([gap_first, (gap_first + gap_last) // 2, gap_last])
        ]
        is_mask_char = characters(_MASK_CHAR_PATTERN)[gap_chars]
        transitions = np.diff(
            is_mask_char.all(axis=0) & (gap_last - gap_first < 3), prepend=0, append=0
        )
        merge_first = np.flatnonzero(transitions > 0)
        merge_last = np.flatnonzero(transitions < 0)
        starts = np.insert(starts, merge_first, starts[merge_first])
        ends = np.insert(ends, merge_first, ends[merge_last])
    return words.with_spans(starts, ends)


def learn_terms(sample: DataFrame) -> dict[Term, float]:
    """Return terms that predict toxicity in ``sample`` (``text``, ``label``), with log odds ratios.

    Every word and stem is counted by label, and those significantly associated with toxic texts
    become candidates. These are collected to the driver, which is safe because the sample is
    bounded, and selected greedily by log-likelihood ratio. Very long texts are processed in
    windows, which does not change the counts.
    """
    count_terms = partial(_map_span_batches, _count_terms_by_label)
    partial_counts_df = flat_map_texts_streaming(
        sample, count_terms, "term long, stem boolean, toxic long, clean long"
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    is_total = F.col("term") == _ALL_WORDS_KEY
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    counts_df, totals = pin_with_metrics(
        partial_counts_df.groupBy("term", "stem").agg(*sums),
        lambda df: pin(df.where(toxic >= MIN_SUPPORT)),
        terms=F.count("*"),
        toxic=F.sum(F.when(is_total, toxic)),
        clean=F.sum(F.when(is_total, clean)),
    )
    if not (totals["toxic"] and totals["clean"]):
        return {}
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    term_count = toxic + clean
    llr = _log_likelihood_ratio_term(
        toxic, term_count * base_rate
    ) + _log_likelihood_ratio_term(clean, term_count * (1 - base_rate))
    candidates = (
        counts_df.where(
            ~is_total & (toxic >= max(MIN_PRECISION, base_rate) * term_count)
        )
        .where(llr >= math.log(totals["terms"]))
        .withColumn("merit", llr * F.when(F.col("stem"), _STEM_DISCOUNT).otherwise(1))
        .collect()
    )
    return {
        term: math.log(
            (row.toxic + base_rate)
            / (row.clean + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        for term, row in _select_terms(
            candidates, sample.where(F.col("label") == 1)
        ).items()
    }


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _select_terms(candidates: list[Row], toxic_docs: DataFrame) -> dict[Term, Row]:
    """Greedily select candidates by score, skipping those made redundant by earlier selections."""
    candidates_by_hash = {row.term: row for row in candidates}
    find_occurrences = partial(
        _find_term_occurrences, wanted=np.array(list(candidates_by_hash), np.int64)
    )
    keyed_df = toxic_docs.select(F.xxhash64("text").alias("doc"), "text")
    postings = (
        flat_map_texts_streaming(
            keyed_df,
            partial(_map_span_batches, find_occurrences),
            "term long, spelling string, doc long",
        )
        .groupBy("term", "spelling")
        .agg(F.collect_set("doc").alias("docs"))
        .collect()
    )
    selected = {}
    selected_stems = set()
    covering_stems = set()
    matches_per_doc = Counter()
    for posting in sorted(
        postings,
        key=lambda p: (-candidates_by_hash[p.term].merit, -len(p.spelling), p.term),
    ):
        term = make_default_term(
            posting.spelling, candidates_by_hash[posting.term].stem
        )
        support = sum(
            matches_per_doc[doc] < MATCHES_FOR_COVERAGE for doc in posting.docs
        )
        overlaps = not selected_stems.isdisjoint(_covering_stems(term)) or (
            term.stem and term.text in covering_stems
        )
        if support >= MIN_SUPPORT and not overlaps:
            selected[term] = candidates_by_hash[posting.term]
            selected_stems.update([term.text] * term.stem)
            covering_stems.update(_covering_stems(term))
            matches_per_doc.update(posting.docs)
    return selected


def _covering_stems(term: Term) -> set[str]:
    """Return the stems that subsume ``term``: its prefixes, or substrings in unspaced scripts."""
    starts = range(len(term.text) if is_unspaced_script(term.text) else 1)
    return {
        term.text[start : end + 1]
        for start in starts
        for end in range(start, len(term.text))
    }


def _enumerate_term_forms(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary ID, stem length (0 if whole) and hash of each distinct word's terms."""
    word_indices = words.vocabulary[0]
    starts = words.starts[word_indices]
    lengths = words.lengths[word_indices]
    is_unspaced = characters(UNSPACED_SCRIPTS)[words.points[starts]]
    whole_word_ids = np.flatnonzero(~is_unspaced)
    forms = [
        (
            whole_word_ids,
            np.zeros_like(whole_word_ids),
            ~words.hashes[word_indices[whole_word_ids]],
        )
    ]
    for length in range(1, MAX_STEM_LENGTH + 1):
        eligible_ids = np.flatnonzero(
            (lengths >= length) & (is_unspaced | (length >= MIN_STEM_LENGTH))
        )
        hashes = words.hash_spans(starts[eligible_ids], starts[eligible_ids] + length)
        forms.append((eligible_ids, np.full_like(eligible_ids, length), hashes))
    vocab_ids, stem_lengths, hashes = map(np.concatenate, zip(*forms))
    return vocab_ids, stem_lengths, hashes.view(np.int64)


def _map_span_batches(
    work: Callable, chunk: pa.RecordBatch, window: int = CHUNK_BYTES
) -> Iterator:
    """Call ``work(chunk, spans)`` for each batch of the chunk's candidate spans."""
    span_batches = iter_words_for_distinct_counts(
        chunk["text"],
        lambda texts: extract_candidate_spans(TokenizedTexts(texts)),
        MAX_STEM_LENGTH,
        window,
    )
    return (work(chunk, spans) for spans in span_batches)


def _count_terms_by_label(
    chunk: pa.RecordBatch, words: TokenizedTexts
) -> list[np.ndarray]:
    """Count each term's occurrences in toxic and clean texts, deduplicating words per text."""
    vocab_ids, stem_lengths, hashes = _enumerate_term_forms(words)
    term_hashes, first_indices, term_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    text_indices, occurrence_vocab_ids = words.once_per_text()
    labels = chunk["label"].to_numpy()[text_indices]
    columns = [
        np.append(term_hashes, _ALL_WORDS_KEY),
        np.append(stem_lengths[first_indices] > 0, False),
    ]
    for class_indicator in (labels, 1 - labels):
        term_counts = np.bincount(
            term_indices, np.bincount(occurrence_vocab_ids, class_indicator)[vocab_ids]
        )
        columns.append(np.append(term_counts, class_indicator.sum()).astype(np.int64))
    return columns


def _find_term_occurrences(
    chunk: pa.RecordBatch, words: TokenizedTexts, wanted: np.ndarray
) -> list:
    """Return the term hash, spelling and document for each text and word with a ``wanted`` term."""
    vocab_ids, stem_lengths, hashes = _enumerate_term_forms(words)
    is_wanted = np.isin(hashes, wanted)
    prefixes = zip(words.vocabulary[0][vocab_ids[is_wanted]], stem_lengths[is_wanted])
    spellings = pa.array(
        [words.spell(word_idx)[: end or None] for word_idx, end in prefixes],
        pa.string(),
    )
    forms = pa.table(
        {
            "place": vocab_ids[is_wanted],
            "term": hashes[is_wanted],
            "spelling": spellings,
        }
    )
    text_indices, occurrence_vocab_ids = words.once_per_text()
    occurrences = pa.table(
        {"place": occurrence_vocab_ids, "doc": chunk["doc"].take(text_indices)}
    )
    joined = occurrences.join(forms, "place", join_type="inner", use_threads=False)
    return [joined[name].combine_chunks() for name in ("term", "spelling", "doc")]
