"""Mix sources to target weights with hash-threshold sampling, using only Spark SQL.

A source upsampled to 2.3 times its size contributes every document twice, plus a third copy of the
documents whose hash is below a threshold. Thresholds are found from histograms of size by source
and hash bucket, so the documents are neither sorted nor shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.cuts import KEY_BITS, find_weighted_cutoffs
from scorecellar.llm.rows import ASCII_WHITESPACE, pack_rows, unpack_rows
from scorecellar.operators.lookup import Lookup
from scorecellar.operators.ordering import with_row_number
from scorecellar.runtime import pin, pin_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size``, the word count split on ASCII whitespace.

    Also includes ``text_hash``, which distinguishes rows with a null ``doc_id``.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{ASCII_WHITESPACE}]+")), F.lit(0)
    )
    size = word_count.cast("long").alias("size")
    text_hash = _text_hash(docs).alias("text_hash")
    return pin(docs.select("doc_id", "source", size, text_hash))


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, "turn", [F.col("source").asc_nulls_last()])
        weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", F.lit(list(weights))[weight_index])

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Sampling plan per source and budget: full ``epochs``, and a hash ``cut`` for a partial epoch.

    The mixtures are nested: a smaller budget never samples a document more often than a larger one.
    """

    thresholds: Lookup
    budgets: tuple[float, ...]
    seed: int

    def assign(self, rows: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add ``source_size``, the source's ``target`` size and each row's number of ``copies``.

        Rows whose source is not in the plan get zero copies.
        """
        if budget not in self.budgets:
            raise ValueError(f"the mixture was planned for the budgets {self.budgets}")
        budget_plan = self.thresholds.table.where(F.col("budget") == budget)
        thresholds = Lookup(budget_plan, "source", self.thresholds.size_bytes)
        packed = pack_rows(
            rows, source=F.col("source"), key=_sampling_key(rows, self.seed)
        )
        copies = F.col("epochs") + (F.col("key") <= F.col("cut")).cast("int")
        return unpack_rows(
            thresholds.join(packed),
            source_size=F.col("source_size"),
            target=F.col("target"),
            copies=F.coalesce(copies, F.lit(0)),
        )

    def take(self, rows: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with each row emitted unchanged once per assigned copy."""
        keys = {
            "doc_id": F.col("doc_id"),
            "source": F.col("source"),
            "text_hash": _text_hash(rows),
        }
        assigned = self.assign(pack_rows(rows, **keys), budget)
        return unpack_rows(
            assigned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        )


def plan_mixture(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan mixtures of ``doc_sizes`` (``doc_id``, ``source``, ``size``), scanning it several times.

    A budget is a fraction of the total size of all rows. It is allocated to sources by weight, with
    each source capped at ``max_epochs`` times its size; any shortfall is redistributed to the other
    sources where possible. Each source then meets its target to within half a document.

    A null source is treated like any other source, and a null size as 0. A source of size 0
    contributes nothing. Rows with the same source and ID get the same number of copies. Rows with
    a null ID are sampled by text hash.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    rows = doc_sizes.select(
        "source", size.alias("weight"), _sampling_key(doc_sizes, seed).alias("draw")
    )
    source_sizes = rows.groupBy("source").agg(F.sum("weight").alias("source_size"))
    sources, metrics = pin_with_metrics(
        weight_fn(source_sizes), total=F.sum("source_size")
    )

    source_size = F.col("source_size")
    total_size = metrics["total"] or 0
    cap = source_size * float(max_epochs)
    levels = {
        float(budget): _compute_water_fill_level(sources, cap, budget * total_size)
        for budget in budgets
    }
    budget_levels = F.explode(
        F.create_map(*(F.lit(x) for pair in levels.items() for x in pair))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0)).cast(
        "int"
    )
    search_ranges = (
        sources.select("*", budget_levels.alias("budget", "level"))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), cap))
        .select("source", "budget", "source_size", "target", epochs.alias("epochs"))
        .withColumn("goal", F.col("target") - F.col("epochs") * source_size)
        .withColumns({"low": F.lit(0).cast("long"), "high": F.lit(2**KEY_BITS - 1)})
    )
    thresholds = find_weighted_cutoffs(
        rows, F.col("draw"), Lookup.of(search_ranges, "source")
    )
    return Mixture(thresholds, tuple(levels), seed)


def _text_hash(rows: DataFrame) -> Column:
    """Return the fallback key for a null ID, from documents or :func:`compute_word_counts` output."""
    if "text" in rows.columns:
        return F.when(F.isnull("doc_id"), F.xxhash64("text"))
    return (
        F.col("text_hash") if "text_hash" in rows.columns else F.lit(None).cast("long")
    )


def _sampling_key(rows: DataFrame, seed: int) -> Column:
    hashed = F.xxhash64(F.lit(f"mix {seed}"), "doc_id", _text_hash(rows))
    return F.shiftrightunsigned(hashed, 64 - KEY_BITS)


def _compute_water_fill_level(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the size per unit of weight at which the sources, each capped, fill the budget."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        sums = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        )
        capped_size, uncapped_weight = sums.first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
