"""Regression analysis of the factors associated with per-user charges."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, isnotnull, log1p

from tallyhouse.learning.fitting import ROUNDING_TOLERANCE
from tallyhouse.reports.engagement import summarize_user_engagement
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import STG_DATAPOINTS, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.literals import create_literal_table

# Predictors are considered collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


def _solve_ols(
    rows: int, means: np.ndarray, covariances: np.ndarray
) -> list[tuple[float, float]] | None:
    """Return coefficients and standard errors, intercept first. Input moments list the predictors, then the response."""
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    degrees_of_freedom = rows - len(means)
    stddevs = np.sqrt(np.diag(cov_xx))
    if degrees_of_freedom < 1 or stddevs.min() < ROUNDING_TOLERANCE:
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    cov_xx_inv = np.linalg.inv(cov_xx)
    slopes = cov_xx_inv @ cov_xy
    variance_scale = (
        max(covariances[-1, -1] - slopes @ cov_xy, 0.0) / degrees_of_freedom
    )
    coefficients = np.append(means[-1] - means[:-1] @ slopes, slopes)
    std_errors = np.sqrt(
        variance_scale
        * np.append(1 + means[:-1] @ cov_xx_inv @ means[:-1], np.diag(cov_xx_inv))
    )
    return list(zip(coefficients.tolist(), std_errors.tolist(), strict=True))


def fit_ols(
    df: DataFrame, response: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Fit ordinary least squares with an intercept, returning `term`, `coefficient`, `std_error` and `rows`.

    A single aggregation computes the means and covariances, and only that small matrix is inverted. Estimates are null
    if the predictors are collinear or there are too few rows, whereas Spark ML would fall back to an iterative solver.
    """
    variables = [*predictors.values(), response]
    observations = df.select(
        *(
            variable.cast("double").alias(f"x{index}")
            for index, variable in enumerate(variables)
        )
    )
    columns = observations.columns
    rows, means, covariances = observations.agg(
        count("*"),
        array(*map(avg, columns)),
        array(
            *(
                array(*(covar_pop(*sorted([column, other])) for other in columns))
                for column in columns
            )
        ),
    ).first()
    term_names = ["intercept", *predictors]
    estimates = _solve_ols(
        rows, np.array(means, float), np.array(covariances, float)
    ) or [(None, None)] * len(term_names)
    records = [
        (name, *estimate, rows)
        for name, estimate in zip(term_names, estimates, strict=True)
    ]
    return create_literal_table(
        df.sparkSession,
        records,
        "term string, coefficient double, std_error double, rows bigint",
    )


def fit_revenue_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Regress each user's log charges on goal count, active days, and premium plan and credit card indicators.

    Counts are log1p-transformed, so their coefficients can be interpreted as elasticities. The coefficients measure
    association, not causation.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    predictors = {
        "log_goals": log1p("goals"),
        "log_active_days": log1p("active_days"),
        "has_plan": isnotnull("premium_plan_id"),
        "has_card": col("has_credit_card"),
    }
    estimates = fit_ols(summarize_user_engagement(facts), log1p("charged"), predictors)
    return estimates.withColumnRenamed("rows", "users")
