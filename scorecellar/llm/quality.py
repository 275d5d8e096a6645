"""Quality classifier: a factorisation machine over hashed words, text structure and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorecellar.llm.arrays import (
    flatten_list_array,
    parent_indices,
    sigmoid,
    to_list_array,
)
from scorecellar.llm.chunks import CHUNK_BYTES, to_utf8_bytes, make_text_udf
from scorecellar.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from scorecellar.llm.rows import with_struct_fields
from scorecellar.llm.training import sample_labelled_docs
from scorecellar.llm.words import TokenizedTexts, character_kinds, iter_text_windows
from scorecellar.runtime import pin_with_metrics

MAX_TRAINING_ROWS = 20_000
WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10

# Character classes whose frequencies are used as features. Later classes take precedence.
CHARACTER_CLASSES = {
    "letters": r"[\p{L}\p{M}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "symbols": r"[\p{P}\p{S}]",
    "stops": r"[.,;:。，、]",
    "spaces": r"\s",
    "line_feeds": r"\n",
}
STRUCTURAL_FEATURES = (
    "other_characters",
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "doubled_words",
    "commonest_word",
)

# Structural features are clipped at this many standard deviations from the mean and scaled
# to [-1, 1].
_MAX_Z_SCORE = 4

_FEATURE_COLUMN_TYPES = {"buckets": "int", "values": "float", "structure": "float"}
_NUM_FEATURES = 1 + len(STRUCTURAL_FEATURES) + WORD_BUCKETS + METADATA_BUCKETS


@dataclass(frozen=True)
class _FeatureEncoder:
    """Assembles sparse feature vectors: bias, standardised structural features, words, metadata."""

    means: np.ndarray
    deviations: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> SparseRows:
        n_rows = batch.num_rows
        n_dense = 1 + len(STRUCTURAL_FEATURES)
        structure = flatten_list_array(batch["structure"])[0].reshape(n_rows, -1)
        scaled = np.clip(
            (structure - self.means) / (_MAX_Z_SCORE * self.deviations), -1, 1
        )
        dense_values = np.insert(scaled, 0, 1, axis=1).ravel()
        buckets, lengths = flatten_list_array(batch["buckets"])
        meta_buckets, meta_lengths = flatten_list_array(batch["metadata"])
        return SparseRows.side_by_side(
            SparseRows(
                np.full(n_rows, n_dense),
                np.tile(np.arange(n_dense), n_rows),
                dense_values,
            ),
            SparseRows(
                lengths, n_dense + buckets, flatten_list_array(batch["values"])[0]
            ),
            SparseRows(
                meta_lengths,
                n_dense + WORD_BUCKETS + meta_buckets,
                np.ones(len(meta_buckets), np.float32),
            ),
        )


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    encoder: _FeatureEncoder
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality. Null text is scored as an empty string.

        Very long texts are processed in windows. This does not affect the score, except that a
        word of over a million letters is counted as several words.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
            columns = dict(
                zip(_FEATURE_COLUMN_TYPES, describe_texts(texts)), metadata=metadata
            )
            model = broadcast_model.value
            return [
                sigmoid(model.machine.logits(model.encoder(pa.record_batch(columns))))
            ]

        score_udf = make_text_udf(docs.sparkSession, score_batch, "score double")
        return with_struct_fields(
            docs, score_udf("text", _metadata_buckets(docs, self.metadata))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality model on at most ``max_training_rows`` labelled documents.

    Features come from the text and the ``metadata`` columns. Numeric columns are binned by order
    of magnitude, other columns are categorical, and null is its own category. If there are no
    labels, every text scores 0.5. Duplicate rows are not removed.
    """
    inputs = docs.select(
        "doc_id", "text", _metadata_buckets(docs, metadata).alias("metadata")
    )
    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _FEATURE_COLUMN_TYPES.items()
    )
    features_udf = make_text_udf(docs.sparkSession, describe_texts, schema)
    sample = sample_labelled_docs(inputs, labels, label, max_training_rows)
    sample = sample.withColumn("draw", F.xxhash64("text", "doc_id"))

    structure_cols = [F.col("structure")[i] for i in range(len(STRUCTURAL_FEATURES))]
    examples, metrics = pin_with_metrics(
        with_struct_fields(sample, features_udf("text")).drop("doc_id", "text"),
        rows=F.count("*"),
        means=F.array(*(F.coalesce(F.avg(c), F.lit(0)) for c in structure_cols)),
        deviations=F.array(
            *(F.greatest(F.stddev_pop(c), F.lit(0.01)) for c in structure_cols)
        ),
    )
    encoder = _FeatureEncoder(
        *(np.array(metrics[name], np.float32) for name in ("means", "deviations"))
    )
    machine = fit_factorization_machine(
        examples, metrics["rows"], _NUM_FEATURES, encoder, training
    )
    return QualityModel(machine, encoder, tuple(metadata))


def _metadata_buckets(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def discretize(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.col(name)
        value = F.col(name).cast("double")
        return F.signum(value) * F.rint(F.log2(1 + F.abs(value)))

    hashes = (F.hash(F.lit(name), discretize(name)) for name in column_names)
    return F.array(*(F.pmod(h, F.lit(METADATA_BUCKETS)) for h in hashes)).cast(
        "array<int>"
    )


class _TextCounts(NamedTuple):
    """Raw feature counts for a batch of texts.

    ``cells`` holds flattened (text, word bucket) indices and ``uses`` their term frequencies. The
    other fields have one entry per text.
    """

    cells: np.ndarray
    uses: np.ndarray
    by_kind: np.ndarray
    words: np.ndarray
    letters: np.ndarray
    short: np.ndarray
    doubled: np.ndarray


def _count_text_features(tokens: TokenizedTexts) -> _TextCounts:
    n_texts = len(tokens.counts)
    n_classes = len(CHARACTER_CLASSES) + 1
    cells = tokens.owner * WORD_BUCKETS + (tokens.hashes % WORD_BUCKETS).view(np.int64)
    char_classes = character_kinds(tuple(CHARACTER_CLASSES.values())).take(
        tokens.points
    )
    text_class_indices = (
        parent_indices(np.diff(tokens.text_starts)) * n_classes + char_classes
    )
    repeats_previous = np.zeros(len(tokens.owner), bool)
    repeats_previous[1:] = (np.diff(tokens.hashes) == 0) & (np.diff(tokens.owner) == 0)
    word_stats = tokens.lengths, tokens.lengths <= 3, repeats_previous
    return _TextCounts(
        *np.unique(cells, return_counts=True),
        np.bincount(text_class_indices, minlength=n_texts * n_classes).reshape(
            n_texts, -1
        ),
        tokens.counts,
        *(np.bincount(tokens.owner, values, n_texts) for values in word_stats),
    )


def _count_text_features_by_window(text: str, window_size: int) -> _TextCounts:
    """Compute :func:`_count_text_features` for a single text, one window at a time.

    The working arrays cover only ``window_size`` code points.
    """
    term_freqs = np.zeros(WORD_BUCKETS, np.int64)
    partial_counts = []
    last_word_hash = None
    for window_slice in iter_text_windows(text, window_size):
        tokens = TokenizedTexts(pa.array([text[window_slice]]))
        counts = _count_text_features(tokens)
        term_freqs[counts.cells] += counts.uses
        # Each window gets a trailing line feed (the last class); count only one for the whole text.
        counts.by_kind[0, -1] -= window_slice.start > 0
        if len(tokens.hashes):
            counts.doubled[0] += tokens.hashes[0] == last_word_hash
            last_word_hash = tokens.hashes[-1]
        partial_counts.append(counts[2:])
    return _TextCounts(
        np.flatnonzero(term_freqs),
        term_freqs[term_freqs > 0],
        *map(sum, zip(*partial_counts)),
    )


def describe_texts(texts: pa.Array, window: int = CHUNK_BYTES) -> list[pa.Array]:
    """Return each text's word buckets, their L2-normalised values and ``STRUCTURAL_FEATURES``."""
    if len(texts) == 1:
        counts = _count_text_features_by_window(
            to_utf8_bytes(texts)[0].decode(errors="replace"), window
        )
    else:
        counts = _count_text_features(TokenizedTexts(texts))
    n_texts = len(texts)
    n_words = np.maximum(counts.words, 1)
    text_indices, buckets = np.divmod(counts.cells, WORD_BUCKETS)
    n_distinct = np.bincount(text_indices, minlength=n_texts)
    max_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_freq, text_indices, counts.uses)
    structure = np.column_stack(
        [
            np.sqrt(counts.by_kind / counts.by_kind.sum(axis=1, keepdims=True)),
            np.log(n_words),
            np.log1p(counts.letters / n_words),
            counts.short / n_words,
            n_distinct / n_words,
            counts.doubled / n_words,
            max_freq / n_words,
        ]
    )
    return [
        to_list_array(buckets.astype(np.int32), n_distinct),
        to_list_array(
            np.sqrt(counts.uses / n_words[text_indices]).astype(np.float32), n_distinct
        ),
        to_list_array(
            structure.astype(np.float32).ravel(),
            np.full(n_texts, len(STRUCTURAL_FEATURES)),
        ),
    ]
