"""Exploratory analysis of the wine measurements: distributions, skew, correlations and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.operators.correlation import pearson_matrix
from scorecellar.operators.ordering import preview_rows
from scorecellar.operators.profiles import numeric_summary
from scorecellar.operators.reshape import level_text, unpivot_categorical
from scorecellar.operators.scaling import Scaler, outlying_rows, skew_screen
from scorecellar.plans.wine import charts
from scorecellar.plans.wine.study import LOG_RECIPE, OUTLIER_Z_THRESHOLD
from scorecellar.sources.tables import MEASUREMENTS, read_table


def _read_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wines")


def wine_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six wines, ordered by ``sample_id``."""
    return preview_rows(_read_wines(spark, data_dir), "sample_id")


def wine_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, mean, min, max and missing count of each measurement and quality."""
    return numeric_summary(_read_wines(spark, data_dir), [*MEASUREMENTS, "quality"])


def wine_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wines by color and by quality, including missing values."""
    levels = unpivot_categorical(_read_wines(spark, data_dir), ["color", "quality"])
    return levels.groupBy("dimension", level_text().alias("level")).agg(
        F.count("*").alias("n")
    )


def wine_skew_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with absolute skewness above 1, and their skewness after a log transform."""
    return skew_screen(_read_wines(spark, data_dir), MEASUREMENTS)


def wine_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics per standardised measurement, before and after log transforms."""
    return charts.standardised_boxes(_read_wines(spark, data_dir))


def wine_box_stats_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of each transformed measurement for red and white wines."""
    return charts.boxes_by_color(_read_wines(spark, data_dir))


def wine_histograms_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of each transformed measurement, with bins shared across colors."""
    return charts.histograms_by_color(_read_wines(spark, data_dir))


def wine_density_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each transformed measurement for red and white wines."""
    return charts.densities_by_color(_read_wines(spark, data_dir))


def wine_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scatter-plot bin counts on a 30x30 grid for each measurement pair and color."""
    return charts.scatter_bins(_read_wines(spark, data_dir))


def wine_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the transformed measurements."""
    matrix = pearson_matrix(
        LOG_RECIPE.apply(_read_wines(spark, data_dir)), MEASUREMENTS
    )
    return matrix.withColumnsRenamed(charts.PAIR_NAMES)


def wine_correlation_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations overall and within each color, to reveal confounding by color."""
    return charts.correlations_by_color(_read_wines(spark, data_dir))


def wine_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant predictor pairs: absolute Pearson or Spearman correlation above 0.6."""
    return charts.redundant_pairs(_read_wines(spark, data_dir))


def wine_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements in long format with their z-scores."""
    wines = _read_wines(spark, data_dir)
    zscores = Scaler.fit(wines, MEASUREMENTS).long_form(wines, "sample_id")
    return zscores.select("sample_id", "feature", "value", "z")


def wine_outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wines with an absolute z-score above 3 on any transformed measurement."""
    transformed_wines = LOG_RECIPE.apply(_read_wines(spark, data_dir))
    return outlying_rows(
        transformed_wines, MEASUREMENTS, "sample_id", OUTLIER_Z_THRESHOLD
    )
