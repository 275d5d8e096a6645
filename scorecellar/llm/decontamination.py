"""Detect benchmark items in training documents, including edited or paraphrased copies.

The first pass counts the benchmark's words across the corpus to determine which of an item's
n-grams are too rare to occur by chance. These n-grams are the seeds. Rarity is estimated from word
frequencies, so seeds stay rare no matter how often the item itself has leaked. The second pass
extracts the passages around candidate seeds. Passages are joined to items on the seeds, and each
candidate pair is scored with Smith-Waterman alignment.

Seeds are skip-grams: they may skip words in both the item and the document, and are hashed on the
remaining words only. They still match when every second or third word is substituted, inserted or
deleted.

Only bounded-size Bloom filters are broadcast, so the benchmark can be any size, and documents
without a seed are not shuffled. Long items are split into overlapping parts, each aligned only with
the words around its own seeds, so alignment size does not grow with item or document length.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecellar.llm.alignment import GAP_PENALTY, MATCH_SCORE, MISMATCH_PENALTY, align
from scorecellar.llm.arrays import concat_ranges, to_list_array
from scorecellar.llm.bloom import BloomFilter
from scorecellar.llm.chunks import flat_map_texts, make_text_udf
from scorecellar.llm.rows import pack_rows, row_key, unpack_rows, with_struct_fields
from scorecellar.llm.words import WordHashes
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import pin, pin_with_metrics, union_all

_PASSAGE_SCHEMA = (
    "row_key string, stretch long, first long,"
    " codes array<int>, grams array<long>, places array<int>"
)

# A copy with more than two inserted words per item word would score below zero.
_MAX_SPAN_RATIO = 3

# Cost of one substituted or deleted word, measured in matching words.
_EDIT_COST = 1 + max(MISMATCH_PENALTY, GAP_PENALTY) / MATCH_SCORE

# Seed shape for items shorter than one n-gram.
_UNIGRAM_SHAPE = (0,)

# Number of bits to rotate an n-gram hash by before XORing in the next word.
_HASH_ROTATION_BITS = 21

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and contamination detection.

    An n-gram has ``seed_words`` words and skips up to ``skipped_words`` between them. It is a seed
    if its expected rate of random matches is at most ``max_chance`` per corpus word. For each
    shape, the rarest 25% of an item's n-grams are always seeds.

    An alignment counts as contamination if its score, in matching words, reaches both ``min_share``
    of the item's length and ``min_words``. A score of ``sure_words`` is enough for any item.

    A copy of an entire item is exempt from ``min_words`` if its probability, estimated from word
    frequencies, is at most ``max_copy_chance`` per corpus word. One edited word is allowed if the
    remaining words still meet that threshold and the item has at least twice ``seed_words`` words,
    which leaves a seed intact.

    Items longer than ``part_words`` are split into parts of that length with 50% overlap. An item
    has leaked if any of its parts has.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    part_words: int = 256
    max_copy_chance: float = 1e-12
    skipped_words: int = 2

    def __post_init__(self) -> None:
        if self.part_words < 2 * max(self.seed_words, self.min_words):
            raise ValueError(
                "part_words must be at least twice seed_words and min_words"
            )

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Word offsets of each skip-gram shape, starting with the contiguous shape."""
        offsets = range(1, self.seed_words + self.skipped_words)
        return [(0, *rest) for rest in combinations(offsets, self.seed_words - 1)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's best alignment with every item (``item_id``, ``text``) it contains.

    The result has the document's ``row_key``, ``item_id``, ``score`` (1 for a complete, exact
    copy), and the zero-based word span from ``start`` (inclusive) to ``end`` (exclusive). A long
    item's score is the mean over its parts, with unmatched parts counting as 0, and its span covers
    all matched parts.

    Case and punctuation are ignored. Null and empty texts never match, and duplicate rows in either
    table count once. Very long texts are read in windows and stored as 8 bytes per word.
    """
    parts, metrics = pin_with_metrics(
        _split_benchmark_items(benchmark, config),
        words=F.coalesce(F.sum(F.size("words")), F.lit(0)),
        longest=F.coalesce(F.max(F.size("words")), F.lit(1)),
        shortest=F.coalesce(F.min(F.size("words")), F.lit(config.seed_words)),
    )
    frequencies = _compute_word_frequencies(docs, parts, metrics["words"])
    parts = _with_min_matching_words(parts, frequencies, config)
    seeds = Lookup.of(_select_rare_seeds(parts, frequencies, config), "gram")
    seed_filter = BloomFilter.of(
        seeds.table, "gram", metrics["words"] * len(config.shapes)
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    shapes = config.shapes + [_UNIGRAM_SHAPE] * (
        metrics["shortest"] < config.seed_words
    )
    extract = partial(
        _extract_passages,
        broadcast_filter,
        shapes,
        _MAX_SPAN_RATIO * metrics["longest"],
    )
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    passages = pin(
        flat_map_texts(keyed_docs, extract, _PASSAGE_SCHEMA).dropDuplicates(
            ["row_key", "stretch"]
        )
    )

    pairs = pin(_find_candidate_pairs(passages, seeds))
    codes = F.transform("words", lambda word: F.shiftright(word, 32).cast("int"))
    encoded_parts = parts.withColumn("needle", codes).drop("words")
    part_lookup = Lookup.of(encoded_parts, "part")
    alignment_inputs = part_lookup.join(
        _trim_to_seed_windows(pairs, passages), "inner", keys=pairs
    )
    return pin(_aggregate_by_item(_find_leaked_parts(alignment_inputs)))


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``score``, ``n_items`` and the best match per document.

    Clean documents have score 0 and null ``item_id``, ``start`` and ``end``. Ties on score are
    broken by the higher ``item_id``.
    """
    best_match = F.max(F.struct("score", "item_id", "start", "end")).alias("leak")
    by_document = find_contamination(docs, benchmark, config).groupBy("row_key")
    matches = by_document.agg(best_match, F.count("*").alias("n"))
    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(matches, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("leak").alias("contaminated"),
            F.coalesce("leak.score", F.lit(0.0)).alias("score"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            *(f"leak.{name}" for name in ("item_id", "start", "end")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated_keys = find_contamination(docs, benchmark, config).select("row_key")
    return unpack_rows(
        pack_rows(docs, row_key=row_key()).join(
            contaminated_keys, "row_key", "left_anti"
        )
    )


def _split_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Split each ``item`` into overlapping parts and return the ``words`` of each ``part``.

    Identical parts are deduplicated; ``copies`` is how many of the item's ``n_parts`` a row covers.
    """
    encode_udf = make_text_udf(
        benchmark.sparkSession, _encode_items, "words array<long>"
    )
    items = with_struct_fields(
        benchmark.select("item_id", "text").distinct(), encode_udf("text")
    )
    last_start = F.greatest(F.size("words") - config.part_words + 1, F.lit(1))
    starts = F.array_union(
        F.sequence(F.lit(1), last_start, F.lit(config.part_words // 2)),
        F.array(last_start),
    )
    part_slices = F.transform(
        starts, lambda start: F.slice("words", start, config.part_words)
    )
    return (
        items.where(F.size("words") > 0)
        .withColumns({"item": F.xxhash64("text", "item_id"), "n_parts": F.size(starts)})
        .select("item", "item_id", "n_parts", F.explode(part_slices).alias("words"))
        .groupBy("item", "item_id", "n_parts", "words")
        .agg(F.count("*").alias("copies"))
        .withColumn("part", F.xxhash64("item", "words"))
    )


def _compute_word_frequencies(
    docs: DataFrame, parts: DataFrame, n_words: int
) -> Lookup:
    """Compute the corpus ``frequency`` of each benchmark ``word`` that occurs in the corpus."""
    vocabulary = BloomFilter.of(
        parts.select(F.explode("words").alias("word")), "word", n_words
    )
    count_words = partial(
        _count_words, docs.sparkSession.sparkContext.broadcast(vocabulary)
    )
    partial_counts = flat_map_texts(
        docs.select("text"), count_words, "word long, count long"
    )
    counts, metrics = pin_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words=F.sum("count"),
    )
    frequency = (F.col("count") / (metrics["words"] or 1)).alias("frequency")
    return Lookup.of(counts.select("word", frequency), "word")


def _with_min_matching_words(
    parts: DataFrame, frequencies: Lookup, config: ContaminationConfig
) -> DataFrame:
    """Add ``needed``, the number of matching words required for a part to count as leaked.

    Parts too short to distinguish from a random match are dropped.
    """
    length = F.size("words")
    log_frequency = F.log("frequency")
    short_parts = parts.where(length - _EDIT_COST < config.min_words)
    known_words = frequencies.join(
        short_parts.select("part", F.explode("words").alias("word")), "inner"
    )
    part_stats = known_words.groupBy("part").agg(
        F.count("*").alias("known"),
        F.round(F.sum(log_frequency), 6).alias("log_chance"),
        F.min(log_frequency).alias("rarest"),
    )

    n_unknown = length - F.col("known")
    log_threshold = math.log(config.max_copy_chance)
    # Any word could be the edited one. Assume the rarest, which makes a random match most likely.
    edit_adjustment = F.when(n_unknown == 0, F.log(length) - F.col("rarest")).when(
        n_unknown == 1, 0
    )
    allows_edit = (length >= 2 * config.seed_words) & (
        F.col("log_chance") + edit_adjustment <= log_threshold
    )
    allows_exact = (n_unknown == 0) & (F.col("log_chance") <= log_threshold)
    full_copy_threshold = F.when(allows_edit, length - _EDIT_COST).when(
        allows_exact, length
    )
    overlap_threshold = F.greatest(
        length * config.min_share, F.least(full_copy_threshold, F.lit(config.min_words))
    )
    min_matches = F.least(overlap_threshold, F.lit(config.sure_words)).alias("needed")
    with_thresholds, metrics = pin_with_metrics(
        parts.join(part_stats, "part", "left").select(*parts.columns, min_matches),
        skipped=F.count_if(F.col("needed") > length),
    )
    if metrics["skipped"]:
        _log.warning(
            "%d benchmark items are too short to tell from chance", metrics["skipped"]
        )
    return with_thresholds.where(F.col("needed") <= length)


def _select_rare_seeds(
    parts: DataFrame, frequencies: Lookup, config: ContaminationConfig
) -> DataFrame:
    """Return each seed ``gram``, its ``part``, and ``reach``, how far a copy can extend from it.

    N-grams containing a word absent from the corpus are excluded. A short part that can match with
    an edited word gets one more seed than a single edit can invalidate.
    """
    words = frequencies.join(
        parts.select("part", F.posexplode("words").alias("at", "word"))
    )
    ordered_log_freqs = F.sort_array(
        F.collect_list(F.struct("at", F.log("frequency").alias("log")))
    ).log
    length = F.size("words")
    weighted_parts = parts.join(
        words.groupBy("part").agg(ordered_log_freqs.alias("logs")), "part"
    ).select(
        "part",
        "words",
        "logs",
        (_MAX_SPAN_RATIO * length).alias("reach"),
        (F.col("needed") < F.least(length, F.lit(config.min_words))).alias("fragile"),
    )
    short_parts = weighted_parts.where(length < config.seed_words)
    ngrams = pin(
        union_all(
            [
                _build_ngrams(weighted_parts, config.shapes),
                _build_ngrams(short_parts, [_UNIGRAM_SHAPE]),
            ]
        )
    )

    # Correct for multiple comparisons: a document yields every shape at every position, and an
    # item's gapped shapes share one false-positive budget.
    n_comparisons = F.when(F.col("shape") > 0, len(config.shapes) ** 2).otherwise(
        len(config.shapes)
    )
    duplicate_counts = Lookup.of(
        ngrams.groupBy("gram").count().where(F.col("count") > 1), "gram"
    )
    log_prob = F.col("log_chance") + F.log(
        n_comparisons * F.coalesce("count", F.lit(1))
    )
    rarity_window = Window.partitionBy("part", "shape").orderBy(log_prob)
    ranks = {
        "rank": F.percent_rank().over(rarity_window),
        "place": F.rank().over(rarity_window),
    }
    is_rare = (log_prob <= math.log(config.max_chance)) | (F.col("rank") <= 0.25)
    is_fallback = (
        F.col("fragile")
        & (F.col("shape") == 0)
        & (F.col("place") <= config.seed_words + 1)
    )
    seeds = (
        duplicate_counts.join(ngrams).withColumns(ranks).where(is_rare | is_fallback)
    )
    return seeds.select("gram", "part", "reach").distinct()


def _build_ngrams(parts: DataFrame, shapes: list[tuple[int, ...]]) -> DataFrame:
    """Return each n-gram's hash (``gram``), ``shape`` index and summed log word frequency.

    N-grams containing a word absent from the corpus are dropped.
    """

    def combine_hashes(acc: Column, word: Column) -> Column:
        rotated = F.shiftleft(acc, _HASH_ROTATION_BITS).bitwiseOR(
            F.shiftrightunsigned(acc, 64 - _HASH_ROTATION_BITS)
        )
        return rotated.bitwiseXOR(word)

    positions = [F.col("at") + F.col("places")[i] for i in range(len(shapes[0]))]
    return (
        parts.select(
            "*", F.posexplode(F.lit(list(map(list, shapes)))).alias("shape", "places")
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
        .withColumn(
            "gram", reduce(combine_hashes, (F.get("words", pos) for pos in positions))
        )
        .withColumn(
            "log_chance", F.round(sum(F.get("logs", pos) for pos in positions), 6)
        )
        .where(F.isnotnull("log_chance"))
        .drop("words", "logs", "at", "places")
    )


def _find_candidate_pairs(passages: DataFrame, seeds: Lookup) -> DataFrame:
    """Join passages to parts on seeds. Any copy lies in the word range [``low``, ``high``)."""
    passage_ngrams = passages.select(
        "row_key", "stretch", F.inline(F.arrays_zip("grams", "places"))
    )
    position, reach = F.col("place"), F.col("reach")
    low = F.greatest(F.min(position - reach), F.lit(0))
    return (
        seeds.join(passage_ngrams.toDF("row_key", "stretch", "gram", "place"), "inner")
        .groupBy("row_key", "stretch", "part")
        .agg(low.alias("low"), F.max(position + reach).alias("high"))
    )


def _trim_to_seed_windows(pairs: DataFrame, passages: DataFrame) -> DataFrame:
    """Slice each pair's passage ``codes`` to the window that can contain a copy."""
    low, high = F.col("low"), F.col("high")
    return pairs.join(passages, ["row_key", "stretch"]).select(
        "row_key",
        "part",
        (F.col("first") + low).alias("first"),
        F.slice("codes", low + 1, high - low).alias("codes"),
    )


def _find_leaked_parts(pairs: DataFrame) -> DataFrame:
    """Align each ``needle`` with its ``codes`` and keep the best match per document and part."""
    align_udf = F.arrow_udf(
        _align_to_struct, "score long, start long, end long"
    ).asNondeterministic()
    matching_words = F.col("best.score") / MATCH_SCORE
    length = F.size("needle")
    bounds = (
        (F.col("first") + F.col(f"best.{bound}")).alias(bound)
        for bound in ("start", "end")
    )
    return (
        pairs.withColumn("best", align_udf("needle", "codes"))
        .where(matching_words >= F.col("needed"))
        .groupBy("row_key", "item_id", "item", "n_parts", "part", "copies")
        .agg(
            F.max(F.struct((matching_words / length).alias("score"), *bounds)).alias(
                "leak"
            )
        )
    )


def _aggregate_by_item(leaked_parts: DataFrame) -> DataFrame:
    """Aggregate part matches by document and item. If items share an id, keep the best match."""
    score = F.sum(F.col("leak.score") * F.col("copies")) / F.max("n_parts")
    bounds = F.min("leak.start").alias("start"), F.max("leak.end").alias("end")
    return (
        leaked_parts.groupBy("row_key", "item_id", "item")
        .agg(F.struct(score.alias("score"), *bounds).alias("leak"))
        .groupBy("row_key", "item_id")
        .agg(F.max("leak").alias("leak"))
        .select("row_key", "item_id", "leak.*")
    )


def _encode_items(texts: pa.Array) -> list[pa.Array]:
    words = WordHashes(texts)
    return [to_list_array(words.hashes.view(np.int64), words.counts)]


def _count_words(vocabulary: Broadcast, chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Count the benchmark's words in a chunk. All other words are counted together as word 0."""
    hashes = WordHashes(chunk["text"]).hashes
    vocab_hashes = hashes[vocabulary.value.may_hold(hashes)].view(np.int64)
    words, counts = pa.array(vocab_hashes).value_counts().flatten()
    return [np.append(words, 0), np.append(counts, len(hashes) - len(vocab_hashes))]


def _find_candidate_seeds(
    words: WordHashes, shape: tuple[int, ...], sieve: BloomFilter
) -> tuple:
    """Return the start position and hash of each n-gram that passes the Bloom filter.

    The hash must match the one computed in :func:`_build_ngrams`.
    """
    n_ngrams = max(len(words.hashes) - shape[-1], 0)
    shifted_hashes = (words.hashes[offset : offset + n_ngrams] for offset in shape)
    ngrams = reduce(
        lambda acc, word: (acc << _HASH_ROTATION_BITS | acc >> 64 - _HASH_ROTATION_BITS)
        ^ word,
        shifted_hashes,
    )
    positions = sieve.may_hold(ngrams)
    positions = positions[words.owner[positions] == words.owner[positions + shape[-1]]]
    return positions, ngrams[positions]


def _extract_passages(
    sieve: Broadcast, shapes: list, reach: int, chunk: pa.RecordBatch
) -> list:
    """Extract a passage for each ``reach``-word block with seeds, padded by ``reach`` on each side.

    Passages are keyed by block index (``stretch``), since two can start at a text's first word.
    """
    words = WordHashes(chunk["text"])
    candidates = (_find_candidate_seeds(words, shape, sieve.value) for shape in shapes)
    positions, ngrams = map(np.concatenate, zip(*candidates))
    order = positions.argsort(kind="stable")
    positions = positions[order]
    ngrams = ngrams[order]
    block_start = positions - (positions - words.first[words.owner[positions]]) % reach
    _, first_seed, seed_counts = np.unique(
        block_start, return_index=True, return_counts=True
    )

    text_idx = words.owner[positions[first_seed]]
    start = np.maximum(positions[first_seed] - reach, words.first[text_idx])
    end = np.minimum(
        positions[first_seed + seed_counts - 1] + reach, words.first[text_idx + 1]
    )
    codes = words.hashes[concat_ranges(start, end - start)].view(np.int64) >> 32
    return [
        chunk["row_key"].take(text_idx),
        (positions[first_seed] - words.first[text_idx]) // reach,
        start - words.first[text_idx],
        to_list_array(codes.astype(np.int32), end - start),
        to_list_array(ngrams.view(np.int64), seed_counts),
        to_list_array(
            (positions - np.repeat(start, seed_counts)).astype(np.int32), seed_counts
        ),
    ]


def _align_to_struct(needles: pa.Array, haystacks: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(align(needles, haystacks)), ["score", "start", "end"]
    )
