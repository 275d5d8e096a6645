"""Incrementally maintain a single key's effects table as new batches arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.numbers import is_finite
from scorecellar.models.effects.model import shrunken_mean
from scorecellar.runtime import pin_with_metrics
from scorecellar.sources.store import Store

# Parquet has no min/max statistics for Spark's timestamps, so data skipping uses an integer column.
_LOGGED_MICROS_COL = "logged_micros"


@dataclass(frozen=True)
class IncrementalEffects:
    """A persisted table of counts, sums and effects, updated without rescanning the history.

    Version ``v`` of ``accepted`` holds the rows added by batch ``v``, and version ``v`` of
    ``effects`` includes them. Rows are deduplicated on ``row_id``, so replaying a batch is
    idempotent. If the job fails between the two writes, the next merge recovers.

    Duplicates must have the same ``logged_at``, which is used to prune the search for rows that
    were already accepted.
    """

    store: Store
    label: str
    key: str
    row_id: str
    logged_at: str
    penalty: float

    def initialise(self, history_df: DataFrame) -> None:
        """Write the initial effects table if it does not exist yet."""
        if not self.store.has("effects"):
            self._publish(
                self._totals(history_df).withColumn("n_initial", F.col("n")), version=0
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the batch's levels and recompute all effects against the new global mean."""
        self._catch_up()
        logged_micros = F.unix_micros(self.logged_at).alias(_LOGGED_MICROS_COL)
        incoming_df = batch_df.select(self.row_id, logged_micros, self.key, self.label)
        new_df = self._not_yet_accepted(incoming_df.dropDuplicates([self.row_id]))
        version = self.store.next_version("effects")
        self.store.write(
            "accepted", new_df.sortWithinPartitions(_LOGGED_MICROS_COL), version
        )
        self._catch_up()

    def table(self) -> DataFrame:
        """Return the current effects and each level's ``status`` relative to the initial load."""
        status = (
            F.when(F.col("n_initial") == 0, "inserted")
            .when(F.col("n_initial") == F.col("n"), "kept")
            .otherwise("updated")
        )
        current_df = self.store.read("effects")
        return current_df.select(
            self.key, "n", self._sum, "effect", status.alias("status")
        )

    def accepted_between(
        self, first_micros: int | None, last_micros: int | None
    ) -> DataFrame:
        """Return the accepted rows logged in an inclusive time range, skipping files outside it."""
        bounds = (F.lit(bound).cast("bigint") for bound in (first_micros, last_micros))
        return self.store.read_appended("accepted").where(
            F.col(_LOGGED_MICROS_COL).between(*bounds)
        )

    @property
    def _sum(self) -> str:
        return f"{self.label}_sum"

    def _totals(self, df: DataFrame) -> DataFrame:
        grouped = df.where(is_finite(self.label)).groupBy(self.key)
        return grouped.agg(F.count("*").alias("n"), F.sum(self.label).alias(self._sum))

    def _not_yet_accepted(self, df: DataFrame) -> DataFrame:
        if not self.store.has("accepted"):
            return df
        df, time_range = pin_with_metrics(
            df,
            first_micros=F.min(_LOGGED_MICROS_COL),
            last_micros=F.max(_LOGGED_MICROS_COL),
        )
        return df.join(self.accepted_between(**time_range), self.row_id, "left_anti")

    def _catch_up(self) -> None:
        version = self.store.next_version("effects")
        if version in self.store.versions("accepted"):
            batch_totals_df = self._totals(self.store.read("accepted", version))
            current_df = self.store.read("effects").drop("effect")
            combined_df = current_df.unionByName(
                batch_totals_df.withColumn("n_initial", F.lit(0))
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in ("n", self._sum, "n_initial")
            ]
            self._publish(combined_df.groupBy(self.key).agg(*sum_exprs), version)

    def _publish(self, totals_df: DataFrame, version: int) -> None:
        totals_df, metrics = pin_with_metrics(
            totals_df, mean=F.try_divide(F.sum(self._sum), F.sum("n"))
        )
        residual_sum = F.col(self._sum) - F.col("n") * F.lit(metrics["mean"]).cast(
            "double"
        )
        effect = shrunken_mean(residual_sum, F.col("n"), self.penalty)
        self.store.write("effects", totals_df.withColumn("effect", effect), version)
