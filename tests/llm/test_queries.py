"""Tests for the corpus queries and pipeline on the sample tables."""

import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorecellar.llm import queries, queries_sql
from scorecellar.llm.tables import read_benchmark, read_documents, read_labels
from scorecellar.llm.training import in_fold
from scorecellar.runtime import get_shared_dir
from scorecellar.sources.store import Store
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def write_tables(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries_sql.EXACT_COPY_GROUPS),
        (queries.repeated_line_removal, queries_sql.REPEATED_LINE_REMOVAL),
    ],
    ids=["exact copies", "repeated lines"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    actual = query(spark, sample_dir)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    scored = query(spark, sample_dir).toPandas()
    labeled = scored.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    held_out = labeled[
        [zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in labeled["doc_id"]]
    ]
    assert len(held_out) == labeled["held_out"].sum() == held_out["held_out"].sum()
    recall = (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    assert len(recall) == 2 and recall.min() > 0.8

    flipped_label = F.when(in_fold(folds, fold), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels = read_labels(spark, sample_dir).withColumn(label, flipped_label)
    docs = read_documents(spark, sample_dir).withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    rescored = query(
        spark, write_tables(tmp_path, documents=docs.repartition(3), labels=labels)
    )
    assert dict(rescored.select("doc_id", "score").collect()) == pytest.approx(
        dict(zip(scored["doc_id"], scored["score"])), abs=1e-6
    )


def test_held_out_language_accuracy(spark, sample_dir):
    predictions = (
        queries.document_languages(spark, sample_dir).where("held_out").toPandas()
    )
    labeled = predictions.merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert (labeled["lang_pred"] == labeled["lang"]).mean() > 0.98


def test_every_verbatim_benchmark_item_is_reported(spark, sample_dir):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet")["text"]
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    verbatim_ids = docs["doc_id"][
        [any(item in text for item in items) for text in docs["text"]]
    ]
    contaminated_ids = (
        queries.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .toPandas()["doc_id"]
    )
    assert set() < set(verbatim_ids) <= set(contaminated_ids) and len(
        contaminated_ids
    ) < 0.05 * len(docs)


def test_pipeline_applies_every_stage(spark, sample_dir, odd_docs, tmp_path, capsys):
    docs = with_conflicting_columns(read_documents(spark, sample_dir))
    docs = docs.unionByName(odd_docs.where("doc_id IS NULL OR doc_id < 7"))
    finnish_text = "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa kirkkaasti järven yllä."
    docs = docs.unionByName(
        with_conflicting_columns(create_documents_df(spark, [(-1, finnish_text, None)]))
    )
    docs = docs.withColumn("size", F.lit("XL"))
    data_dir = write_tables(
        tmp_path, documents=docs, benchmark=read_benchmark(spark, sample_dir)
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    pinned_before = set(shared_dir.glob("pinned-*"))
    sharded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/output")
    assert set(shared_dir.glob("pinned-*")) == pinned_before
    stages = [
        Store(spark, f"{data_dir}/output").read(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.columns == docs.columns for stage in stages[:-1])
    assert_columns_preserved(sharded_df)

    lang_filtered, deduplicated, decontaminated, mixed, shards = (
        stage.toPandas() for stage in stages
    )
    assert (
        docs.count()
        > len(lang_filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 0.8 * docs.count()
    )
    assert (
        lang_filtered["text"].str.contains("[A-Za-z]|[^\0-~]").all()
        and deduplicated["text"].is_unique
    )
    assert (
        set(mixed["text"]) < set(decontaminated["text"]) and not mixed["text"].is_unique
    )
    assert sorted(shards["text"]) == sorted(mixed["text"])
    assert sorted(set(shards["shard"])) == list(range(queries.SHARDS))
    assert finnish_text not in set(lang_filtered["text"]) and set(shards["size"]) == {
        "XL"
    }
    slot_gaps = (
        shards.sort_values("slot").groupby(["shard", "doc_id"])["slot"].diff().dropna()
    )
    assert (slot_gaps == 1).mean() < 0.1

    rerun_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/output")
    assert sorted(rerun_df.inputFiles()) == sorted(sharded_df.inputFiles())

    cli_args = [
        "--tables",
        data_dir,
        "--output",
        f"{data_dir}/output",
        "--shards",
        f"{data_dir}/shards",
    ]
    corpus_pipeline.main(cli_args)
    assert capsys.readouterr().out.splitlines()[-1] == f"sharding {len(shards)}"
    assert len(list(tmp_path.glob("shards/shard=*"))) == queries.SHARDS


def test_language_filter_accepts_any_language_without_labels(spark, sample_dir):
    docs = create_documents_df(
        spark, [(1, "some words", None), (2, "12", None), (3, None, None)]
    )
    with pytest.warns(UserWarning, match="no document has a lang"):
        filtered_df = corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    with pytest.raises(ValueError, match="column lang"):
        corpus_pipeline.keep_known_languages(spark, docs.drop("lang"), sample_dir)


def test_pipeline_handles_empty_input_and_rejects_changed_input(
    spark, sample_dir, no_docs, tmp_path
):
    data_dir = write_tables(
        tmp_path, documents=no_docs, benchmark=read_benchmark(spark, sample_dir)
    )
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/output").isEmpty()
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, sample_dir, f"{data_dir}/output")
