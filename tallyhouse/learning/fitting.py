"""Fit, apply, evaluate and save linear models with Spark ML. Features must be finite doubles."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import TableStore, pending_folder

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01

# Floating-point error from merging partial aggregates can give a constant column a standard deviation up to this value.
ROUNDING_TOLERANCE = 1e-12


def _fit_pipeline(
    estimator: Estimator,
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
) -> PipelineModel:
    """Assemble features and fit the estimator. Empty input yields a constant model predicting 0 (probability 0.5)."""
    if train_df.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    labeled = train_df.select(
        col(label_col).cast("double").alias("label"), *feature_cols
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(labeled)


def fit_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on a boolean label."""
    return _fit_pipeline(
        LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4, maxIter=50),
        train_df,
        label_col,
        feature_cols,
    )


def fit_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a ridge regression in a single pass using the normal equations."""
    return _fit_pipeline(
        LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        train_df,
        label_col,
        feature_cols,
    )


def linear_predictor(model: PipelineModel) -> Column:
    """Return the intercept plus the weighted sum of the features. Unlike `transform`, this avoids building vectors."""
    if isinstance(model.stages[0], SQLTransformer):
        return lit(0.0)
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(),
        linear_model.coefficients.toArray().tolist(),
        strict=True,
    )
    return sum(
        (col(feature) * weight for feature, weight in weights),
        lit(linear_model.intercept),
    )


def predict_probability(model: PipelineModel) -> Column:
    """Return the predicted probability of the positive class."""
    return 1 / (1 + exp(-linear_predictor(model)))


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of binary classification metrics. ROC AUC is null unless both classes are present."""
    eval_df = predictions.select(
        col(label_col).cast("double").alias("label"),
        col(probability_col).alias("chance"),
    )
    num_rows, num_positives, brier = eval_df.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(pow(chance - label, 2))"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(eval_df)
        if 0 < num_positives < num_rows
        else None
    )
    schema = "rows bigint, positives bigint, area_under_roc double, brier_score double"
    return create_literal_table(
        predictions.sparkSession, [(num_rows, num_positives, auc, brier)], schema
    )


def save_model(
    store: TableStore,
    name: str,
    model: PipelineModel,
    evaluate: Callable[[], DataFrame],
) -> None:
    """Save the `pipeline` (for `PipelineModel.load`) and the `quality` metrics from `evaluate` to `models/<name>`."""
    with pending_folder(store.spark, store.path(f"models/{name}")) as pending_path:
        pending_store = TableStore(store.spark, pending_path)
        _, metrics = run_concurrently(
            store.spark,
            lambda: model.save(pending_store.path("pipeline")),
            lambda: pending_store.write("quality", evaluate()).first(),
        )
    log.info("quality of %s on held-out rows: %s", name, metrics.asDict())
