"""Tests for detecting benchmark contamination in documents."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecellar.llm.alignment import GAP_PENALTY, MATCH_SCORE, MISMATCH_PENALTY, align
from scorecellar.llm.bloom import BloomFilter
from scorecellar.llm.decontamination import (
    ContaminationConfig,
    _find_candidate_seeds,
    drop_contaminated,
    find_contamination,
    build_contamination_report,
)
from scorecellar.llm.words import TokenizedTexts
from scorecellar.runtime import create_local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def smith_waterman(query, target):
    best_score, row = 0, [0] * (len(target) + 1)
    for query_word in query:
        prev_row, row = row, [0]
        for j, target_word in enumerate(target):
            diagonal = prev_row[j] + (
                MATCH_SCORE if query_word == target_word else -MISMATCH_PENALTY
            )
            row.append(
                max(0, diagonal, prev_row[j + 1] - GAP_PENALTY, row[j] - GAP_PENALTY)
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.integers(-2, 2), min_size=1)] * 2), min_size=1))
def test_alignment_matches_reference_smith_waterman(pairs):
    queries, targets = (
        pa.array(sequences, pa.list_(pa.int32())) for sequences in zip(*pairs)
    )
    for (query, target), (score, start, end) in zip(pairs, align(queries, targets).T):
        assert score == smith_waterman(query, target)
        assert score == smith_waterman(query, target[start:end])


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=24), min_size=1, max_size=4))
def test_ngram_hashes_depend_only_on_words_for_all_shapes(texts):
    words = TokenizedTexts(pa.array(texts))
    match_all_filter = BloomFilter(np.full(2, -1), 63)
    ngram_hashes = set()
    for shape in ContaminationConfig().shapes:
        ngrams = [
            ngram
            for text in texts
            for ngram in zip(*(text.split()[offset:] for offset in shape))
        ]
        ngram_hashes |= set(
            zip(
                ngrams,
                _find_candidate_seeds(words, shape, match_all_filter)[1],
                strict=True,
            )
        )
    assert (
        len(ngram_hashes)
        == len(dict(ngram_hashes))
        == len(set(dict(ngram_hashes).values()))
    )


def test_detects_edited_and_frequently_repeated_copies(spark, as_if_large):
    item = generate_text(1000, 40).split()
    frequent_item = generate_text(1001, 30).split()
    edited = [
        "swapped" if n % 5 == 0 else word for n, word in enumerate(item) if n != 17
    ]
    edited.insert(27, "two more")
    inserts = {
        0: ", ".join(item).upper(),
        1: " ".join(edited),
        2: " ".join(item[10:26]),
        3: " ".join(item[:6]),
        4: " ".join(reversed(item)),
    }
    inserts |= dict.fromkeys(range(200, 300), " ".join(frequent_item[:16]))
    rows = [
        (n, f"{generate_text(n, 300)} {inserts.get(n, '')} {generate_text(~n, 200)}")
        for n in range(300)
    ]
    benchmark = create_local_frame(
        spark, [(7, " ".join(item)), (8, " ".join(frequent_item))], ITEMS_SCHEMA
    )
    report_by_id = {
        row.doc_id: row
        for row in build_contamination_report(
            create_documents_df(spark, rows), benchmark
        ).collect()
    }

    matches = {n: row.item_id for n, row in report_by_id.items() if row.contaminated}
    assert matches == {0: 7, 1: 7, 2: 7} | dict.fromkeys(range(200, 300), 8)
    assert (report_by_id[0].score, report_by_id[0].start, report_by_id[0].end) == (
        1,
        300,
        340,
    )
    assert report_by_id[1].score == pytest.approx(
        smith_waterman(item, rows[1][1].split()) / (MATCH_SCORE * 40)
    )
    assert len(report_by_id) == len(rows) and report_by_id[3].score == 0


def apply_word_edits(
    words: list[str], edit_type: str, pattern: str, rng: random.Random
) -> list[str]:
    """Change, drop or add a word at each x in the repeating pattern, or at random if it is empty."""
    edits = {
        "change": lambda _: ["zzz"],
        "drop": lambda _: [],
        "add": lambda word: [word, "zzz"],
    }
    offset, result = rng.randrange(12), []
    for position, word in enumerate(words):
        marker = (
            pattern[(position + offset) % len(pattern)]
            if pattern
            else rng.choice("..x")
        )
        edit = edits.get(edit_type) or rng.choice(list(edits.values()))
        result += edit(word) if marker == "x" else [word]
    return result


def test_recall_against_all_pairs_alignment_for_each_edit_type(spark, sample_dir):
    def tokenize(text: str) -> list[str]:
        words = TokenizedTexts(pa.array([text]))
        return list(map(words.spell, range(len(words.starts))))

    benchmark = pd.read_parquet(f"{sample_dir}/benchmark.parquet")
    background = pd.read_parquet(f"{sample_dir}/documents.parquet")["text"]
    items = dict(zip(benchmark.item_id, map(tokenize, benchmark.text)))
    rng = random.Random(0)
    edit_specs = product(
        ["change", "drop", "add", "any"], ["", "...x", "..x", ".x", "..xx"]
    )
    copies = [
        (spec, apply_word_edits(item, *spec, rng))
        for spec, item in product(edit_specs, items.values())
    ]
    pairs = list(product(range(len(copies)), items))
    queries, targets = (
        pa.array(
            [[hash(word) % 2**31 for word in words] for words in sequences],
            pa.list_(pa.int32()),
        )
        for sequences in (
            [items[item_id] for _, item_id in pairs],
            [copies[doc_id][1] for doc_id, _ in pairs],
        )
    )
    expected = [
        (doc_id, item_id)
        for (doc_id, item_id), score in zip(pairs, align(queries, targets)[0])
        if score / MATCH_SCORE >= min(max(len(items[item_id]) / 2, 8), 13)
    ]

    docs = create_documents_df(
        spark, enumerate([*(" ".join(words) for _, words in copies), *background])
    )
    actual = find_contamination(
        docs, create_local_frame(spark, benchmark.itertuples(index=False), ITEMS_SCHEMA)
    ).collect()
    actual = {(int(row.row_key.split(":")[1]), row.item_id) for row in actual}
    recall = pd.Series([pair in actual for pair in expected])
    recall = recall.groupby(pd.Series([copies[doc_id][0] for doc_id, _ in expected]))
    assert len(recall) >= 18 and recall.mean().min() >= 0.9
    assert {pair for pair in actual if pair[0] < len(copies)} <= set(expected)


def test_detects_full_copies_and_excerpts_of_very_long_items(spark):
    book = generate_text(1002, 60_000).split()
    question = generate_text(1003, 20)
    repetitive_text = "hey ho hum " * 10_000
    # The excerpts cover both ends of the item and cross the boundaries between its parts.
    excerpts = {
        start: " ".join(book[start : start + 16]) for start in (0, 120, 248, 59_984)
    }
    inserts = excerpts | {1: " ".join(book), 2: question, 3: "", 4: repetitive_text}
    rows = [
        (n, f"{generate_text(n, 900)} {insert} {generate_text(~n, 50)}")
        for n, insert in inserts.items()
    ]
    benchmark = create_local_frame(
        spark, [(7, " ".join(book)), (8, question), (9, repetitive_text)], ITEMS_SCHEMA
    )
    report_by_id = {
        row.doc_id: row
        for row in build_contamination_report(
            create_documents_df(spark, rows), benchmark
        ).collect()
    }

    spans = {
        n: (row.item_id, row.start, row.end)
        for n, row in report_by_id.items()
        if row.contaminated
    }
    assert spans.pop(4)[0] == 9
    assert spans == dict.fromkeys(excerpts, (7, 900, 916)) | {
        1: (7, 900, 60_900),
        2: (8, 900, 920),
    }
    assert report_by_id[1].score == report_by_id[2].score == report_by_id[4].score == 1
    assert all(0 < report_by_id[start].score < 0.001 for start in excerpts)


def test_aligns_all_passages_with_the_same_start_offset(spark):
    # Synthetic items. Their last words are common, so each has one seed, at its first word.
    item = "k0 k1 k2 k3 k4 k5 k6 k7"
    other_item = "m0 m1 m2 m3 m4 m5 m6 m7"
    config = ContaminationConfig(seed_words=5, max_chance=1e-30)
    both_items = f"{other_item} {generate_text(1, 16)} {item} {generate_text(2, 40)}"
    item_after_seed = (
        f"m0 m1 m2 m3 m4 {generate_text(3, 19)} {item} {generate_text(4, 40)}"
    )
    rows = [
        (1, both_items),
        (1, both_items),
        (2, item_after_seed),
        (3, "k5 k6 k7 m5 m6 m7 " * 20),
    ]
    benchmark = create_local_frame(spark, [(7, item), (8, other_item)], ITEMS_SCHEMA)
    report = build_contamination_report(
        create_documents_df(spark, rows), benchmark, config
    ).where("contaminated")

    actual = report.select("doc_id", "n_items", "item_id", "start", "end").collect()
    assert sorted(actual) == [(1, 2, 8, 0, 8), (1, 2, 8, 0, 8), (2, 1, 7, 24, 32)]


def test_flags_full_matches_of_short_items_unless_likely_by_chance(spark):
    def make_item(prefix: str, length: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(length))

    # Synthetic items by ID. Document 0 makes item 5's words common and item 6's fairly common.
    items = dict(enumerate(map(make_item, "abcdef", (7, 4, 8, 9, 7, 8)), 1))
    inserts = {
        0: "e6 e5 e4 e3 e2 e1 e0 " * 200
        + "f7 f6 f5 f4 f3 f2 f1 f0 " * 50
        + "f7 f6 f1 f0 " * 9,
        1: items[1],
        2: items[2],
        3: items[3].replace("c3", "swapped"),
        4: items[4].replace("d4 ", ""),
        5: items[5],
        6: items[6].replace("f3", "swapped"),
        7: make_item("a", 5),
        8: make_item("b", 3),
    }
    rows = [
        (n, f"{generate_text(n, 300)} {insert} {generate_text(~n, 200)}")
        for n, insert in inserts.items()
    ]
    report = build_contamination_report(
        create_documents_df(spark, rows),
        create_local_frame(spark, list(items.items()), ITEMS_SCHEMA),
    )

    actual = report.where("contaminated").select(
        "doc_id", "item_id", "score", "start", "end"
    )
    assert sorted(actual.collect()) == [
        (1, 1, 1, 300, 307),
        (2, 2, 1, 300, 304),
        (3, 3, 6.5 / 8, 300, 308),
        (4, 4, 7.5 / 9, 300, 308),
        (6, 6, 6.5 / 8, 300, 308),
    ]


def test_detects_item_shorter_than_seed_length(spark):
    # The short item uses words that never occur in the generated text.
    short_item = "k0 k1 k2 k3 k4"
    long_item = generate_text(1000, 20)
    rows = [
        (1, f"{generate_text(1, 500)} {short_item}"),
        (2, f"{long_item} {generate_text(2, 500)} k4 k3 k2 k1 k0"),
    ]
    benchmark = create_local_frame(
        spark, [(7, short_item), (8, long_item)], ITEMS_SCHEMA
    )
    report = build_contamination_report(
        create_documents_df(spark, rows).coalesce(1),
        benchmark,
        ContaminationConfig(seed_words=6),
    )
    actual = report.select("doc_id", "n_items", "item_id", "start", "end").collect()
    assert sorted(actual) == [(1, 1, 7, 500, 505), (2, 1, 8, 0, 20)]


def test_config_rejects_too_small_part_words():
    with pytest.raises(ValueError, match="part_words"):
        ContaminationConfig(part_words=10)


def test_edge_case_rows_and_items(spark, odd_docs):
    tail_excerpt = " ".join(generate_text(4, 250_000).split()[-20:])
    items = [
        (None, generate_text(1, 20)),
        (1, tail_excerpt),
        (1, tail_excerpt),
        (2, None),
        (3, ""),
        (4, "12 345"),
    ]
    decontaminated = drop_contaminated(
        odd_docs, create_local_frame(spark, items, ITEMS_SCHEMA)
    )
    ids = [row.doc_id for row in decontaminated.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted(
        [1, None, 3, 4, 5, 6, 8, -(2**63), 2**63 - 1], key=str
    )
    assert_columns_preserved(decontaminated)


def test_empty_tables(spark, no_docs):
    assert build_contamination_report(
        no_docs, create_local_frame(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    ).isEmpty()
    docs = create_documents_df(spark, [(1, "a b c d"), (2, None)])
    report = build_contamination_report(
        docs, create_local_frame(spark, [], ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in report.collect()] == [False, False]
