"""Segment users by behavior with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, log1p, stddev_pop

from tallyhouse.concurrency import map_concurrently
from tallyhouse.learning.fitting import ROUNDING_TOLERANCE
from tallyhouse.reports.engagement import summarize_user_engagement
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import STG_DATAPOINTS, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableStore, pending_folder

FEATURE_COLUMNS = ["goals", "active_days", "derailments", "charged"]
_SCALED_COLUMNS = [f"z_{feature}" for feature in FEATURE_COLUMNS]

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3


def _compute_scaling_stats(users: DataFrame) -> list[tuple[str, float, float]]:
    """Compute the mean and population standard deviation of each log1p-transformed feature."""
    moments = users.agg(
        *(
            array(avg(log1p(feature)), stddev_pop(log1p(feature)))
            for feature in FEATURE_COLUMNS
        )
    )
    return [
        (feature, mean, stddev)
        for feature, (mean, stddev) in zip(
            FEATURE_COLUMNS, moments.first(), strict=True
        )
    ]


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    is_constant = stddev is None or stddev < ROUNDING_TOLERANCE
    return lit(0.0) if is_constant else (log1p(feature) - mean) / stddev


def _assign_segments(scaled_df: DataFrame, segments: int) -> DataFrame:
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", lit(1))
    vectors = VectorAssembler(
        inputCols=_SCALED_COLUMNS, outputCol="features"
    ).transform(scaled_df)
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01) for seed in range(NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        scaled_df.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        *scaled_df.columns, (col("prediction") + 1).alias("segment")
    )


def segment_users(
    spark: SparkSession, source: str, target: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster users by goals, active days, derailments and charges, each log-transformed and standardized.

    Writes the `scaling` and `centers` tables to `models/user_segments`; these are enough to assign new users to segments.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    users = materialize(
        summarize_user_engagement(facts).select("user_id", *FEATURE_COLUMNS)
    )
    scaling_stats = _compute_scaling_stats(users)
    scaled_features = [_standardize(*stats) for stats in scaling_stats]
    assignments = _assign_segments(
        users.withColumns(dict(zip(_SCALED_COLUMNS, scaled_features, strict=True))),
        segments,
    )

    means = assignments.groupBy("segment").agg(
        *(avg(column).alias(f"mean_{column}") for column in _SCALED_COLUMNS)
    )
    centers = create_literal_table(spark, means.take(segments), means.schema)
    with pending_folder(
        spark, TableStore(spark, target).path("models/user_segments")
    ) as pending_path:
        pending_store = TableStore(spark, pending_path)
        pending_store.write(
            "scaling",
            create_literal_table(
                spark,
                scaling_stats,
                "measure string, log_mean double, log_deviation double",
            ),
        )
        pending_store.write("centers", centers)

    # The centers are safe to broadcast: there is one row per segment regardless of the number of users.
    squared_distance = sum(
        F.pow(col(column) - col(f"mean_{column}"), 2) for column in _SCALED_COLUMNS
    ).alias("squared_distance")
    return assignments.join(broadcast(centers), "segment").select(
        *users.columns, "segment", squared_distance
    )
