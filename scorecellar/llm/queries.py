"""Queries that run the corpus operators on a data directory. Most return one row per document."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.llm.decontamination import build_contamination_report
from scorecellar.llm.exact_dedup import exact_copies
from scorecellar.llm.language_id import fit_language_model
from scorecellar.llm.line_dedup import drop_repeated_lines
from scorecellar.llm.mixing import (
    plan_mixture,
    round_robin_weights,
    compute_word_counts,
)
from scorecellar.llm.packing import split_examples, assign_pieces_to_sequences
from scorecellar.llm.pii_surrogates import replace_pii
from scorecellar.llm.quality import fit_quality
from scorecellar.llm.sharding import assign_shards, stored_bytes
from scorecellar.llm.simhash import simhash_groups
from scorecellar.llm.tables import read_benchmark, read_documents, read_labels
from scorecellar.llm.toxicity import fit_toxicity
from scorecellar.llm.training import in_fold
from scorecellar.runtime import pin

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Spark config entry holding the secret key for PII surrogates. The default is for demos only.
SURROGATE_KEY_SETTING = "spark.scorecellar.surrogates.secret"
_DEMO_SURROGATE_KEY = "not a secret"


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each text with surrogate values."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    if secret_key == _DEMO_SURROGATE_KEY:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can test guesses at real values",
            stacklevel=2,
        )
    return replace_pii(
        read_documents(spark, data_dir).select("doc_id", "text"), secret_key.encode()
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture the same size as the corpus."""
    word_counts = compute_word_counts(read_documents(spark, data_dir))
    mixture = plan_mixture(word_counts, round_robin_weights(SOURCE_WEIGHTS)).assign(
        word_counts
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_labels(spark, data_dir).where(~held_out))
    prediction_cols = _prediction_columns(held_out, MIN_TOXIC_SCORE)
    return model.score(docs).select(*prediction_cols, F.size("hits").alias("n_hits"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one and where."""
    return build_contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    groups = exact_copies(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training.

    Length is the only metadata feature, to avoid biasing scores for an entire source or language.
    """
    length = F.coalesce("n_chars", F.length("text"), F.lit(0)).alias("n_chars")
    docs = read_documents(spark, data_dir).select("doc_id", "text", length)
    held_out = in_fold(4, 2)
    model = fit_quality(
        docs, read_labels(spark, data_dir).where(~held_out), metadata=["n_chars"]
    )
    return model.score(docs).select(*_prediction_columns(held_out, MIN_QUALITY_SCORE))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a digest of the rest."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir), min_documents=10)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the quantity being balanced. ``grown_shard`` is null because changing the shard
    count moves every shard boundary.
    """
    text = F.coalesce("text", F.lit(""))
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_bytes(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        pin(doc_metadata), SHARD_DIMENSIONS, shards=SHARDS, together="text_hash"
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece's position and token checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = split_examples(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    packed = assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _prediction_columns(held_out: Column, min_score: float) -> list[Column | str]:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]
