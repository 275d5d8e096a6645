"""Regression error metrics, and classification metrics derived from a confusion matrix."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecellar.functions.significance import (
    binomial_p_value,
    chi_square_p_value,
    clopper_pearson_interval,
)
from scorecellar.operators.lookup import Lookup, join_lookups, null_safe_join
from scorecellar.runtime import pin


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the RMSE of the non-null errors."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def error_summary(predicted: Column, actual: Column) -> list[Column]:
    """Return the ``rmse``, ``n_scored`` and ``n_dropped`` aggregates over labeled rows.

    ``n_dropped`` counts the rows that have a label but no prediction.
    """
    error = predicted.cast("double") - actual
    return [
        root_mean_square(error).alias("rmse"),
        F.count(error).alias("n_scored"),
        F.count_if(predicted.isNull() & actual.isNotNull()).alias("n_dropped"),
    ]


def compare_prediction_errors(
    df: DataFrame, predictions: dict[str | int, Column], label_col: str
) -> DataFrame:
    """Compute :func:`error_summary` for several predictions in one scan, one row per ``model``."""
    summaries = [
        F.struct(
            F.lit(name).alias("model"), *error_summary(predicted, F.col(label_col))
        )
        for name, predicted in predictions.items()
    ]
    return df.agg(F.array(*summaries).alias("models")).select(F.inline("models"))


@dataclass(frozen=True)
class ConfusionMatrix:
    """Counts of predicted versus actual integer classes, for each model in the ``by`` column.

    ``counts`` is sparse, holding only the observed cells. Rows with either value outside
    ``classes`` are not scored; they are counted in one cell per model with both values null.
    """

    counts: DataFrame
    by: str
    classes: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        model_col: str,
        predicted_col: str,
        actual_col: str,
        labels_df: DataFrame,
    ) -> Self:
        """Build the matrix over the distinct non-null classes in the single-column ``labels_df``."""
        classes = Lookup.of(labels_df.toDF("label").dropna().distinct(), "label")

        def build_class_lookup(name: str) -> Lookup:
            lookup_df = classes.table.toDF(name).withColumn(
                f"{name}_known", F.lit(True)
            )
            return Lookup(lookup_df, name, classes.size_bytes)

        pair_counts_df = (
            df.groupBy(model_col, predicted_col, actual_col)
            .count()
            .toDF(model_col, "predicted", "actual", "n")
        )
        pair_counts_df = pair_counts_df if classes.is_small else pin(pair_counts_df)
        is_scored = F.isnotnull("predicted_known") & F.isnotnull("actual_known")
        grouped = join_lookups(
            pair_counts_df,
            build_class_lookup("predicted"),
            build_class_lookup("actual"),
        ).groupBy(
            model_col,
            *(
                F.when(is_scored, F.col(name)).alias(name)
                for name in ("predicted", "actual")
            ),
        )
        return cls(pin(grouped.agg(F.sum("n").alias("n"))), model_col, classes.table)

    def cells(self) -> DataFrame:
        """Return the dense, zero-filled matrix for each model that has a scored row."""
        all_cells_df = self._each_class("predicted", "actual")
        filled_df = self._scored().unionByName(all_cells_df.withColumn("n", F.lit(0)))
        return filled_df.groupBy(self.by, "predicted", "actual").agg(
            F.sum("n").alias("n")
        )

    def overall(self) -> DataFrame:
        """Return accuracy, no-information rate, RMSE and Cohen's kappa for each model."""
        n = F.col("n_scored").cast("double")
        chance_pairs = F.col("chance_pairs")
        return self._totals().select(
            self.by,
            "n_scored",
            "n_dropped",
            F.try_divide("n_correct", n).alias("accuracy"),
            F.try_divide("n_commonest", n).alias("no_information_rate"),
            F.sqrt(F.try_divide("squared_error", n)).alias("rmse"),
            F.try_divide(
                n * F.col("n_correct") - chance_pairs, n * n - chance_pairs
            ).alias("kappa"),
        )

    def per_class(self) -> DataFrame:
        """Return one-vs-rest metrics for each class, identified by ``label``."""
        tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
        marginals_df = self._margins().where(F.col("label").isNotNull())
        all_classes_df = null_safe_join(
            self._each_class("label"), marginals_df, [self.by, "label"], "left"
        )
        all_classes_df = all_classes_df.fillna(
            0, ["n_correct", "n_predicted", "n_actual"]
        )
        counts_df = all_classes_df.select(
            self.by,
            "label",
            F.col("n_correct").alias("tp"),
            (F.col("n_predicted") - F.col("n_correct")).alias("fp"),
            (F.col("n_actual") - F.col("n_correct")).alias("fn"),
            F.sum("n_actual").over(Window.partitionBy(self.by)).alias("n"),
        ).withColumn("tn", F.col("n") - tp - fp - fn)
        sensitivity = F.try_divide(tp, tp + fn)
        specificity = F.try_divide(tn, tn + fp)
        ppv = F.try_divide(tp, tp + fp)
        rates = {
            "sensitivity": sensitivity,
            "specificity": specificity,
            "ppv": ppv,
            "npv": F.try_divide(tn, tn + fn),
            "f1": F.try_divide(2 * ppv * sensitivity, ppv + sensitivity),
            "prevalence": (tp + fn) / F.col("n"),
            "detection_rate": tp / F.col("n"),
            "detection_prevalence": (tp + fp) / F.col("n"),
            "balanced_accuracy": (sensitivity + specificity) / 2,
        }
        return counts_df.withColumns(rates).drop("n")

    def significance(self) -> DataFrame:
        """Return significance statistics for each model.

        These are the Clopper-Pearson interval for accuracy, a binomial test of accuracy against the
        no-information rate, and the McNemar-Bowker test of symmetry.
        """
        is_overpredicted = F.col("predicted") > F.col("actual")
        class_pairs = self._scored().groupBy(
            self.by,
            F.least("predicted", "actual").alias("low"),
            F.greatest("predicted", "actual").alias("high"),
        )
        imbalance = F.sum(F.when(is_overpredicted, F.col("n")).otherwise(-F.col("n")))
        is_off_diagonal = F.col("low") < F.col("high")
        symmetry_test_df = (
            class_pairs.agg((F.pow(imbalance, 2) / F.sum("n")).alias("term"))
            .groupBy(self.by)
            .agg(
                F.sum(F.when(is_off_diagonal, F.col("term")).otherwise(0.0)).alias(
                    "symmetry_stat"
                ),
                F.count_if(is_off_diagonal).cast("int").alias("symmetry_df"),
            )
        )
        n = F.col("n_scored")
        n_correct = F.col("n_correct")
        ci_low, ci_high = clopper_pearson_interval(n_correct, n)
        return null_safe_join(self._totals(), symmetry_test_df, [self.by]).select(
            self.by,
            n,
            n_correct,
            ci_low.alias("ci_low"),
            ci_high.alias("ci_high"),
            binomial_p_value(n_correct, n, F.try_divide("n_commonest", n)).alias(
                "accuracy_p"
            ),
            "symmetry_stat",
            "symmetry_df",
            chi_square_p_value(F.col("symmetry_stat"), F.col("symmetry_df")).alias(
                "symmetry_p"
            ),
        )

    def _scored(self) -> DataFrame:
        return self.counts.where(F.col("actual").isNotNull())

    def _each_class(self, *col_names: str) -> DataFrame:
        """Cross each model that has a scored row with all classes, once per given column."""
        class_array = self.classes.agg(F.collect_list("label")).scalar()
        df = (
            self._scored()
            .select(self.by)
            .distinct()
            .withColumn("_classes", class_array)
        )
        for name in col_names:
            df = df.withColumn(name, F.explode("_classes"))
        return df.drop("_classes")

    def _margins(self) -> DataFrame:
        """Return the marginal totals per ``label``; the null label counts the unscored rows."""
        predicted, actual, label, n = map(F.col, ("predicted", "actual", "label", "n"))

        def sum_if(condition: Column, value: Column = n) -> Column:
            return F.sum(F.when(condition, value).otherwise(0))

        cell_labels = F.explode(F.array_distinct(F.array(predicted, actual)))
        squared_error = n * F.pow(predicted.cast("double") - actual, 2)
        return (
            self.counts.withColumn("label", cell_labels)
            .groupBy(self.by, "label")
            .agg(
                sum_if(predicted == label).alias("n_predicted"),
                sum_if(actual == label).alias("n_actual"),
                sum_if(predicted == actual).alias("n_correct"),
                sum_if(label.isNull()).alias("n_dropped"),
                sum_if(actual == label, squared_error).alias("squared_error"),
            )
        )

    def _totals(self) -> DataFrame:
        return (
            self._margins()
            .groupBy(self.by)
            .agg(
                F.sum("n_actual").alias("n_scored"),
                F.sum("n_dropped").alias("n_dropped"),
                F.sum("n_correct").alias("n_correct"),
                F.max("n_actual").alias("n_commonest"),
                F.sum("squared_error").alias("squared_error"),
                F.sum(1.0 * F.col("n_predicted") * F.col("n_actual")).alias(
                    "chance_pairs"
                ),
            )
        )
