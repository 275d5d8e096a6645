"""Streaming job for the wine study. Rerun it with the same ``output_dir`` to resume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.models.linear import LinearModel
from scorecellar.models.metrics import root_mean_square
from scorecellar.plans.wine.regression import build_linear_problem
from scorecellar.sources.store import Store
from scorecellar.sources.tables import stream_table
from scorecellar.streaming.batches import append_stream


def stream_wine_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming samples, append them to ``predictions``, and return error metrics by color."""
    store = Store.open(spark, output_dir)
    model_dir = store.folder("model")
    if not LinearModel.is_stored(model_dir):
        build_linear_problem(spark, data_dir).fit().save(model_dir)
    model = LinearModel.load(model_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.predict(batch_df).select(
            "sample_id", "color", "quality", "prediction"
        )

    samples_df = stream_table(spark, data_dir, "probe_wines")
    (predictions_df,) = append_stream(
        samples_df, store, {"predictions": score_batch}, stateful=False
    ).values()
    error = F.col("prediction") - F.col("quality")
    return predictions_df.groupBy("color").agg(
        F.count("*").alias("n"),
        F.count("prediction").alias("n_predicted"),
        F.avg("prediction").alias("mean_prediction"),
        F.count(error).alias("n_scored"),
        root_mean_square(error).alias("rmse"),
    )
