"""Wine quality regression: a mean baseline, a linear model and boosted trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.models.linear import LinearModel, LinearProblem
from scorecellar.models.metrics import (
    compare_prediction_errors,
    error_summary,
    root_mean_square,
)
from scorecellar.models.mllib import boosted_regression
from scorecellar.plans.wine.study import (
    ALL_PREDICTORS,
    LINEAR_PREDICTORS,
    OUTLIER_Z_THRESHOLD,
    BOOTSTRAP_RESAMPLES,
    SEED,
    WHITE_INDICATOR,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table


def build_linear_problem(spark: SparkSession, data_dir: str) -> LinearProblem:
    """Build the linear regression problem from the training set."""
    return LinearProblem.of(
        read_table(spark, data_dir, "wines"), LINEAR_PREDICTORS, "quality"
    )


def wine_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a baseline that always predicts the mean training quality."""
    train_df = read_table(spark, data_dir, "wines")
    n_train, mean_quality = train_df.agg(F.count("quality"), F.avg("quality")).first()
    prediction = F.lit(mean_quality).cast("double")
    return read_table(spark, data_dir, "probe_wines").agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        prediction.alias("mean_quality"),
        F.count("quality").alias("n_scored"),
        root_mean_square(prediction - F.col("quality")).alias("rmse"),
    )


def wine_linear_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress quality on the ten centred predictors, save the ``model`` and return coefficients."""
    model = build_linear_problem(spark, data_dir).fit()
    model.save(Store.open(spark, output_dir).folder("model"))
    return model.coefficients(spark)


def wine_linear_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the linear model, score the raw test set, and write RMSE to ``errors``."""
    store = Store.open(spark, output_dir)
    build_linear_problem(spark, data_dir).fit().save(store.folder("model"))
    model = LinearModel.load(store.folder("model"))
    scored_df = model.predict(read_table(spark, data_dir, "probe_wines"))
    store.write(
        "errors", scored_df.agg(*error_summary(F.col("prediction"), F.col("quality")))
    )
    return scored_df.select("sample_id", "quality", "prediction")


def wine_linear_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's out-of-bag error for each of 25 bootstrap refits."""
    return build_linear_problem(spark, data_dir).bootstrap(
        "sample_id", BOOTSTRAP_RESAMPLES, SEED
    )


def wine_outlier_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's test RMSE when trained with and without outliers."""
    problem = build_linear_problem(spark, data_dir)
    continuous_cols = [
        name for name in LINEAR_PREDICTORS.names if name != WHITE_INDICATOR.name
    ]
    max_abs_z = F.greatest(
        F.lit(0.0), *(F.abs(problem.scaler.z_score(name)) for name in continuous_cols)
    )
    models = problem.fit_subsets(
        {"all": F.lit(True), "trimmed": max_abs_z <= OUTLIER_Z_THRESHOLD}
    )

    test_df = LINEAR_PREDICTORS.complete_rows(
        read_table(spark, data_dir, "probe_wines"), "quality"
    )
    prediction_cols = {variant: model.prediction() for variant, model in models.items()}
    errors_df = compare_prediction_errors(test_df, prediction_cols, "quality")
    n_train = F.coalesce(
        *(
            F.when(F.col("model") == variant, model.n_train)
            for variant, model in models.items()
        )
    )
    return errors_df.select(
        F.col("model").alias("variant"),
        n_train.cast("bigint").alias("n_train"),
        (F.col("n_scored") + F.col("n_dropped")).alias("n_scored"),
        "rmse",
    )


def wine_boosted_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict quality with boosted trees, and write model and mean-baseline RMSE to ``errors``."""
    train_df = ALL_PREDICTORS.complete_rows(
        read_table(spark, data_dir, "wines"), "quality"
    )
    test_df = ALL_PREDICTORS.apply(read_table(spark, data_dir, "probe_wines"))
    scored_df = boosted_regression(
        train_df, test_df, ALL_PREDICTORS.names, "quality", SEED
    )

    store = Store.open(spark, output_dir)
    predictions_df = store.write(
        "predictions", scored_df.select("sample_id", "quality", "prediction")
    )
    mean_quality = F.lit(train_df.agg(F.avg("quality")).first()[0])
    prediction_cols = {
        "boosted": F.col("prediction"),
        "mean": F.when(F.col("prediction").isNotNull(), mean_quality),
    }
    store.write(
        "errors", compare_prediction_errors(predictions_df, prediction_cols, "quality")
    )
    return predictions_df
