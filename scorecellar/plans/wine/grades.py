"""Evaluation of external graders against the wines' true quality labels.

The classes are the distinct quality values in ``wines``. A grade is scored only if its wine has a
quality label and the grade is one of the classes.
"""

from pyspark.sql import DataFrame, SparkSession

from scorecellar.models.metrics import ConfusionMatrix
from scorecellar.operators.lookup import Lookup
from scorecellar.sources.tables import read_table


def _build_confusion_matrix(spark: SparkSession, data_dir: str) -> ConfusionMatrix:
    labelled_wines = (
        read_table(spark, data_dir, "wines").select("sample_id", "quality").dropna()
    )
    quality_lookup = Lookup.of(labelled_wines, "sample_id")
    grades = quality_lookup.join(read_table(spark, data_dir, "wine_grades"))
    return ConfusionMatrix.of(
        grades, "grader", "grade", "quality", labelled_wines.select("quality")
    )


def grade_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grader's confusion matrix, including zero-count cells."""
    return _build_confusion_matrix(spark, data_dir).cells()


def grade_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grader's accuracy, chance-corrected agreement (kappa) and RMSE."""
    return _build_confusion_matrix(spark, data_dir).overall()


def grade_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute significance statistics for each grader.

    Includes an exact confidence interval for accuracy, a test against a no-information baseline
    and a test for bias.
    """
    return _build_confusion_matrix(spark, data_dir).significance()


def grade_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest metrics for each grader and quality class."""
    return (
        _build_confusion_matrix(spark, data_dir)
        .per_class()
        .withColumnRenamed("label", "quality")
    )
