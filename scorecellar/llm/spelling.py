"""Group a corpus's rare spelling variants under frequent words at edit distance 1.

Two words that differ by one edit have one half in common, so each word is searched twice in a
bidirectional FM-index: one half is matched exactly, and the other with one error.

The index is sharded by a blocking key, the hash of the exactly matched half. Each word is indexed
under the keys queried by words of the same length, or one shorter or longer. Each search therefore
needs only one shard, regardless of vocabulary size. For skewed keys, the other half is bisected
recursively until the groups fit. Neighbors are aggregated per shard, so no word pairs are shuffled.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.fm_index import LEFT, RIGHT, WordIndex
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import pin, pin_with_metrics, ship_package, union_all

# Latin-1 letters, for use in a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2

# Building an index takes about 150 bytes of memory per letter.
LETTERS_PER_SHARD = 1_000_000
SKEW_THRESHOLD_WORDS = 20_000
_SEARCH_BATCH_SIZE = 10_000

# Blocking keys per word: two halves for each of three lengths.
_ROUTES_PER_WORD = 6
_NEAR_WORDS_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def word_occurrences(
    docs: DataFrame, letters: str = LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, with A-Z lowercased.

    Runs shorter than ``min_length`` code points are skipped. Null and empty texts produce no rows,
    and duplicate input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    tokens_df = docs.select("doc_id", F.explode(tokens).alias("run"))
    return tokens_df.select("doc_id", _lower_ascii(F.col("run")).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by minimum code point length and count."""
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A predicate on the word alone would be pushed down and evaluate every occurrence twice.
    return counts_df.where(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = MIN_RATIO,
    shard_letters: int = LETTERS_PER_SHARD,
    crowded_words: int = SKEW_THRESHOLD_WORDS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A
    word's form is its most frequent neighbor (ties broken by code point order) if that is at least
    ``min_ratio`` times as frequent, and null otherwise. The root is the end of the chain of forms.

    Null and empty words are dropped, as are words without a positive count. Counts of duplicate
    words are summed. ``shard_letters`` and ``crowded_words`` affect partitioning, not the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    counts_df = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words_df, metrics = pin_with_metrics(
        counts_df.where((F.col("word") != "") & (F.col("n") > 0)),
        letters=F.sum(F.length("word") + 1),
    )
    spark = vocabulary.sparkSession
    ship_package(spark)
    min_shards = math.ceil(_ROUTES_PER_WORD * (metrics["letters"] or 0) / shard_letters)
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    neighbors_df = (
        _build_blocking_keys(words_df, crowded_words)
        .withColumn("shard", F.pmod("anchor", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_search_shard, _NEAR_WORDS_SCHEMA)
    )

    neighbor_sort_key = F.when(
        F.isnotnull("best"), F.struct(-F.col("best_n"), "best", "best_n")
    )
    has_form = F.col("commonest.best_n") >= min_ratio * F.col("n")
    return _resolve_roots(
        words_df.unionByName(neighbors_df, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"), F.min(neighbor_sort_key).alias("commonest")
        )
        .select(
            "word",
            F.when(has_form, F.col("commonest.best")).alias("form"),
            F.when(has_form, F.col("commonest.best"))
            .otherwise(F.col("word"))
            .alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("commonest.best_n")).alias("form_n"),
        )
    )


def _lower_ascii(token: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the token is pure ASCII."""
    translated = F.translate(
        token, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        translated
    )


def _build_blocking_keys(words_df: DataFrame, crowded_words: int) -> DataFrame:
    """Emit a row per word and blocking key (``anchor``) for each possible neighbor ``length``."""
    word_length = F.length("word")
    lengths_df = words_df.withColumn(
        "length", F.explode(F.array(word_length - 1, word_length, word_length + 1))
    )
    keys_df = _bisect_windows(
        lengths_df.withColumns({"start": F.lit(0), "stop": F.col("length") + 1})
    )
    finished_dfs = []
    is_splittable = F.col("stop") - F.col("start") > 1
    while True:
        key_counts_df = keys_df.where(is_splittable).groupBy("anchor").count()
        skewed_keys = Lookup.of(
            key_counts_df.where(F.col("count") > crowded_words), "anchor"
        )
        if not skewed_keys.size_bytes:
            return union_all([*finished_dfs, keys_df])
        flagged_df = skewed_keys.join(keys_df)
        needs_split = F.isnotnull("count") & is_splittable
        finished_dfs.append(flagged_df.where(~needs_split).drop("count"))
        keys_df = pin(_bisect_windows(flagged_df.where(needs_split)))


def _bisect_windows(routes: DataFrame) -> DataFrame:
    """Bisect each window of possible first mismatches and hash the letters outside each half."""
    start, stop = F.col("start"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    halves = F.array(
        F.struct(start, middle.alias("stop")), F.struct(middle.alias("start"), stop)
    )
    key_parts = (
        F.left("word", start),
        start == 0,
        F.right("word", F.col("length") - stop),
    )
    bisected_df = routes.select("word", "n", "length", F.inline(halves)).where(
        start < stop
    )
    return bisected_df.withColumn("anchor", F.xxhash64(*key_parts))


def _search_shard(routes: pa.Table) -> pa.Table:
    """Index a shard's words and search for neighbors from rows keyed by the word's own length."""
    block_sizes = routes.group_by("anchor", use_threads=False).aggregate(
        [("word", "count_distinct")]
    )
    shared_keys = block_sizes.filter(pc.field("word_count_distinct") > 1)["anchor"]
    routes = routes.filter(pc.is_in(routes["anchor"], shared_keys))
    vocabulary = routes.group_by(["word", "n"], use_threads=False).aggregate([])
    vocabulary = vocabulary.sort_by([("n", "descending"), ("word", "ascending")])
    word_lengths = pc.utf8_length(vocabulary["word"]).to_numpy()
    utf32_bytes = "".join(vocabulary["word"].to_pylist()).encode("utf-32-le")
    index = WordIndex(np.frombuffer(utf32_bytes, np.uint32), word_lengths)

    word_ids = pc.index_in(routes["word"], vocabulary["word"]).to_numpy()
    length, start, stop = (
        routes[name].to_numpy() for name in ("length", "start", "stop")
    )
    directions = np.where(2 * stop <= length + 1, LEFT, RIGHT) * (
        length == word_lengths[word_ids]
    )
    neighbor_counts = np.zeros(len(word_lengths), np.int64)
    best_ids = np.full(len(word_lengths), len(word_lengths) - 1)
    for direction, batch_start in product(
        (LEFT, RIGHT), range(0, len(word_ids), _SEARCH_BATCH_SIZE)
    ):
        batch = np.flatnonzero(directions == direction)[
            batch_start : batch_start + _SEARCH_BATCH_SIZE
        ]
        for query_ids, neighbor_ids in index.one_edit_away(
            word_ids[batch], start[batch], stop[batch], direction
        ):
            np.add.at(neighbor_counts, query_ids, 1)
            np.minimum.at(best_ids, query_ids, neighbor_ids)

    columns = [*vocabulary.columns, neighbor_counts, *vocabulary.take(best_ids).columns]
    return pa.table(columns, ["word", "n", "n_near", "best", "best_n"]).filter(
        neighbor_counts > 0
    )


def _resolve_roots(words_df: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping until convergence.

    Each iteration doubles the number of hops and each hop multiplies the word count, so few
    iterations are needed.
    """
    words_df = pin(words_df)
    while True:
        pointers_df = (
            words_df.where(F.isnotnull("form"))
            .select("word", "root")
            .toDF("root", "onward")
        )
        joined_df = Lookup.of(pointers_df, "root").join(words_df)
        joined_df, metrics = pin_with_metrics(joined_df, moved=F.count("onward"))
        words_df = joined_df.withColumn("root", F.coalesce("onward", "root")).drop(
            "onward"
        )
        if not metrics["moved"]:
            return words_df
