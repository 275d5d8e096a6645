"""Tests that results are unchanged when tasks fail midway and are retried."""

import os

import pytest

from scorecellar.llm.decontamination import build_contamination_report
from scorecellar.llm.exact_dedup import exact_copies
from scorecellar.llm.language_id import fit_language_model
from scorecellar.llm.line_dedup import drop_repeated_lines
from scorecellar.llm.manifest import build_manifest
from scorecellar.llm.mixing import (
    plan_mixture,
    round_robin_weights,
    compute_word_counts,
)
from scorecellar.llm.packing import split_examples, build_training_sequences
from scorecellar.llm.pii_surrogates import replace_pii
from scorecellar.llm.quality import fit_quality
from scorecellar.llm.sharding import assign_shards, stored_bytes
from scorecellar.llm.simhash import simhash_groups
from scorecellar.llm.spelling import count_words, group_variants, word_occurrences
from scorecellar.llm.tables import read_benchmark, read_documents, read_labels
from scorecellar.llm.toxicity import fit_toxicity
from tests.support import assert_rows_equal, with_transient_task_failure


def languages(docs):
    return (
        fit_language_model(docs).identify(docs).select("doc_id", "lang_pred", "score")
    )


def mixture(docs):
    return plan_mixture(compute_word_counts(docs), round_robin_weights([1, 2, 3])).take(
        docs
    )


def shards(docs):
    docs_with_size = docs.withColumn("size", stored_bytes("text"))
    return assign_shards(docs_with_size, ["lang", "n_chars"], shards=4)


def surrogates(docs):
    return replace_pii(docs, b"key made up for the test")


def variants(docs):
    return group_variants(count_words(word_occurrences(docs)))


def sequences(docs):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return build_training_sequences(
        split_examples(docs, tokenizer_path, end_id=50256), pad_id=0
    )


def manifest(docs):
    return build_manifest(docs, ["doc_id", "text"], by="lang").drop("witness")


@pytest.mark.parametrize(
    "operator",
    [exact_copies, simhash_groups, drop_repeated_lines, languages, variants, manifest],
)
def test_task_retries_do_not_double_count(spark, tiny_dir, operator):
    docs = read_documents(spark, tiny_dir)
    assert_rows_equal(
        operator(with_transient_task_failure(docs)), operator(docs).collect()
    )


@pytest.mark.parametrize("operator", [mixture, shards, surrogates, sequences])
def test_task_retries_do_not_change_randomized_output(spark, tiny_dir, operator):
    docs = read_documents(spark, tiny_dir)
    assert_rows_equal(
        operator(with_transient_task_failure(docs)), operator(docs).collect()
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_task_retries_do_not_change_training_or_scoring(spark, tiny_dir, fit):
    docs = read_documents(spark, tiny_dir)
    labels = read_labels(spark, tiny_dir)
    expected = dict(fit(docs, labels).score(docs).select("doc_id", "score").collect())
    scored = fit(
        with_transient_task_failure(docs), with_transient_task_failure(labels)
    ).score(with_transient_task_failure(docs))
    assert dict(scored.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_task_retries_do_not_change_contamination_report(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir)
    benchmark = read_benchmark(spark, tiny_dir)
    expected = build_contamination_report(docs, benchmark).collect()
    assert any(row.contaminated for row in expected)
    assert_rows_equal(
        build_contamination_report(
            with_transient_task_failure(docs), with_transient_task_failure(benchmark)
        ),
        expected,
    )
