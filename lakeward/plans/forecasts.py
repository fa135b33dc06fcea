"""Run duration and failure risk models, trained on historical runs and used to score later ones.

Coefficients are rounded to a few significant digits so that predictions don't depend on the
order of floating-point summation across tasks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log1p,
    zeroifnull,
)

from lakeward.functions.times import utc_midnight
from lakeward.operators.tracking import ROW_COUNT_METRIC
from lakeward.plans.monitoring import (
    HISTORY_CUTOFF_DATE,
    STORE_DURATION_METRIC,
    max_metric_value,
    run_failed,
)
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize

SIGNIFICANT_DIGITS = 5

REWEIGHTING_ITERATIONS = 6
# Residuals are floored at this fraction of the mean absolute error to keep the weights finite.
MIN_RESIDUAL_FRACTION = 0.01
SLOW_RUN_FACTOR = 1.5

START_METRICS = ("consumer_lag", "free_disk_gb", "retry_count")
REGULARIZATION = 1e-3


def _round_to_significant_digits(number: float) -> float:
    return float(f"{number:.{SIGNIFICANT_DIGITS}g}")


def _aggregate_run_metrics(
    spark: SparkSession, data_dir: str, history_until: str, **aggregations: Column
) -> DataFrame:
    """Return one row per run with the given aggregations and an ``is_history`` flag marking the training set."""
    return (
        read_table(spark, data_dir, "run_metrics")
        .groupBy("run_id")
        .agg(
            (F.min("logged_at") < utc_midnight(history_until)).alias("is_history"),
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
        )
    )


class LinearDurationModel(NamedTuple):
    """Linear model of duration: a fixed overhead plus a per-row cost."""

    overhead: float
    per_row: float

    def seconds(self, row_count: Column) -> Column:
        return greatest(row_count * self.per_row + self.overhead, lit(0.0))


def fit_duration_model(runs: DataFrame) -> LinearDurationModel | None:
    """Fit an approximate least absolute deviations regression of ``actual_seconds`` on ``row_count``.

    Ordinary least squares would be skewed by the slow outliers that the model is meant to flag. This uses
    iteratively reweighted least squares, starting from the mean per-row cost. Each iteration is a single
    aggregation that weights runs by the inverse of their absolute residual.
    """
    row_count = col("row_count")
    seconds = col("actual_seconds")
    mean_rows, mean_seconds = runs.agg(avg(row_count), avg(seconds)).first()
    if mean_rows is None:
        return None
    model = (
        LinearDurationModel(0.0, _round_to_significant_digits(mean_seconds / mean_rows))
        if mean_rows
        else LinearDurationModel(_round_to_significant_digits(mean_seconds), 0.0)
    )
    candidates, mean_abs_error = [], mean_seconds
    for _ in range(REWEIGHTING_ITERATIONS):
        abs_error = F.abs(seconds - model.seconds(row_count))
        weight = 1 / greatest(
            abs_error,
            lit(
                _round_to_significant_digits(mean_abs_error * MIN_RESIDUAL_FRACTION)
                or 1.0
            ),
        )
        terms = (row_count, seconds, row_count * row_count, row_count * seconds)
        weighted_means = [F.sum(weight * term) / F.sum(weight) for term in terms]
        mean_abs_error, mean_x, mean_y, mean_xx, mean_xy = runs.agg(
            avg(abs_error), *weighted_means
        ).first()
        candidates.append((_round_to_significant_digits(mean_abs_error), model))
        variance = mean_xx - mean_x * mean_x
        slope = (
            (mean_xy - mean_x * mean_y) / variance
            if variance > mean_xx * 1e-9
            else model.per_row
        )
        model = LinearDurationModel(
            _round_to_significant_digits(mean_y - slope * mean_x),
            _round_to_significant_digits(slope),
        )
        if not all(map(math.isfinite, model)):
            break
    return min(candidates)[1]


def stage_duration_model(
    spark: SparkSession, data_dir: str, history_until: str = HISTORY_CUTOFF_DATE
) -> DataFrame:
    """Predict the store stage's duration from row count, and flag later runs that were much slower than predicted."""
    aggregations = {
        "row_count": max_metric_value(ROW_COUNT_METRIC),
        "actual_seconds": max_metric_value(STORE_DURATION_METRIC),
    }
    runs = materialize(
        _aggregate_run_metrics(spark, data_dir, history_until, **aggregations).dropna()
    )
    model = fit_duration_model(runs.filter("is_history"))
    predicted = (
        lit(None).cast("double") if model is None else model.seconds(col("row_count"))
    )
    return runs.filter("NOT is_history").select(
        "run_id",
        *aggregations,
        predicted.alias("predicted_seconds"),
        (col("actual_seconds") > predicted * SLOW_RUN_FACTOR)
        .eqNullSafe(True)
        .alias("is_slow"),
    )


def _build_risk_features() -> list[Column]:
    """Build three features per metric: ``log1p`` (to compress long tails), its square, and a missing-value indicator."""
    features = []
    for metric in START_METRICS:
        log_value = zeroifnull(log1p(metric))
        features += [log_value, log_value * log_value, isnull(metric).cast("double")]
    return features


def fit_failure_risk(runs: DataFrame) -> Column:
    """Fit a logistic regression of ``failed`` on the start metrics and return the failure probability as a column."""
    run_count, failure_count = runs.agg(count("*"), count_if("failed")).first()
    if failure_count in (0, run_count):
        return lit((failure_count + 1) / (run_count + 2))
    features = _build_risk_features()
    training_df = runs.select(
        array_to_vector(array(*features)).alias("features"),
        col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training_df)
    log_odds = sum(
        (
            feature * _round_to_significant_digits(weight)
            for feature, weight in zip(features, model.coefficients, strict=True)
        ),
        lit(_round_to_significant_digits(model.intercept)),
    )
    return 1 / (1 + exp(-log_odds))


def run_failure_risk(
    spark: SparkSession, data_dir: str, history_until: str = HISTORY_CUTOFF_DATE
) -> DataFrame:
    """Train on historical runs and predict each later run's failure probability from the metrics it logs at startup."""
    aggregations = {metric: max_metric_value(metric) for metric in START_METRICS}
    runs = materialize(
        _aggregate_run_metrics(
            spark, data_dir, history_until, failed=run_failed(), **aggregations
        ).dropna(subset="failed")
    )
    risk = fit_failure_risk(runs.filter("is_history"))
    return runs.filter("NOT is_history").select("run_id", "failed", risk.alias("risk"))
