"""Wine quality classifiers: decision tree, random forest and support vector machine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.models.metrics import ConfusionMatrix
from scorecellar.models.mllib import ordinal_svm
from scorecellar.models.trees.classifier import TreeClassifier, TreeProblem
from scorecellar.plans.wine.study import (
    ALL_PREDICTORS,
    CHOSEN_COMPLEXITY,
    CHOSEN_MIN_NODE_SIZE,
    COMPLEXITY_GRID,
    FOREST_FOLDS,
    FOREST_TREES,
    MIN_NODE_SIZE_GRID,
    BOOTSTRAP_RESAMPLES,
    SEED,
    SPLIT_CANDIDATES,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table


def _build_tree_problem(
    spark: SparkSession, data_dir: str, n_folds: int = 0
) -> TreeProblem:
    wines = read_table(spark, data_dir, "wines")
    return TreeProblem.of(wines, ALL_PREDICTORS, "quality", "sample_id", SEED, n_folds)


def _write_evaluation(
    scored_wines: DataFrame, model_name: str, store: Store
) -> DataFrame:
    """Write ``predictions``, ``confusion`` and ``accuracy``, using the test labels as classes."""
    predictions = store.write(
        "predictions", scored_wines.select("sample_id", "quality", "prediction")
    )
    tagged_predictions = predictions.withColumn("model", F.lit(model_name))
    confusion = ConfusionMatrix.of(
        tagged_predictions,
        "model",
        "prediction",
        "quality",
        tagged_predictions.select("quality"),
    )
    store.write_all({"confusion": confusion.cells(), "accuracy": confusion.overall()})
    return predictions


def _save_and_evaluate(
    model: TreeClassifier, model_name: str, test_wines: DataFrame, store: Store
) -> DataFrame:
    model.save(store.folder("model"))
    loaded_model = TreeClassifier.load(store.folder("model"))
    return _write_evaluation(
        loaded_model.predict(test_wines, "sample_id"), model_name, store
    )


def wine_tree_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and prune the decision tree, save it as ``model``, and write its ``rules``."""
    tree = _build_tree_problem(spark, data_dir).fit_tree(CHOSEN_COMPLEXITY)
    store = Store.open(spark, output_dir)
    tree.save(store.folder("model"))
    return store.write("rules", tree.rules().drop("tree"))


def wine_tree_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the decision tree, classify the test wines, and write evaluation metrics."""
    tree = _build_tree_problem(spark, data_dir).fit_tree(CHOSEN_COMPLEXITY)
    test_wines = read_table(spark, data_dir, "probe_wines")
    return _save_and_evaluate(tree, "tree", test_wines, Store.open(spark, output_dir))


def wine_tree_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the complexity parameter by bootstrap accuracy; write the scores and the best tree."""
    search, leaf_counts, tree = _build_tree_problem(spark, data_dir).tune_tree(
        COMPLEXITY_GRID, BOOTSTRAP_RESAMPLES
    )
    store = Store.open(spark, output_dir)
    store.write("resample_scores", search.details(spark, "cp"))
    tree.save(store.folder("model"))
    n_leaves = F.get(F.lit(leaf_counts), "grid_index").cast("bigint").alias("n_leaves")
    return search.summary(spark, "cp").select(
        "grid_index", "cp", "accuracy", n_leaves, "chosen"
    )


def wine_forest_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a 150-tree forest, classify the test wines, and write evaluation metrics."""
    forest = _build_tree_problem(spark, data_dir).fit_forest(
        FOREST_TREES, SPLIT_CANDIDATES, CHOSEN_MIN_NODE_SIZE
    )
    test_wines = read_table(spark, data_dir, "probe_wines")
    return _save_and_evaluate(
        forest, "forest", test_wines, Store.open(spark, output_dir)
    )


def wine_forest_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the forest's minimum node size by cross-validation, and save the refitted forest."""
    problem = _build_tree_problem(spark, data_dir, FOREST_FOLDS)
    search, forest = problem.tune_forest(
        FOREST_TREES, SPLIT_CANDIDATES, MIN_NODE_SIZE_GRID
    )
    forest.save(Store.open(spark, output_dir).folder("model"))
    return search.summary(spark, "min_node").select(
        "min_node",
        F.lit(problem.blocks.n).cast("bigint").alias("n_train"),
        F.col("resample_accuracy").alias("fold_accuracy"),
        "accuracy",
        "chosen",
    )


def wine_svm_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test wines with linear support vector machines and write evaluation metrics."""
    train_wines = ALL_PREDICTORS.complete_rows(
        read_table(spark, data_dir, "wines"), "quality"
    )
    test_wines = ALL_PREDICTORS.apply(read_table(spark, data_dir, "probe_wines"))
    scored_wines = ordinal_svm(train_wines, test_wines, ALL_PREDICTORS.names, "quality")
    return _write_evaluation(scored_wines, "svm", Store.open(spark, output_dir))
