"""Tests that approximate results stay within their error bounds and models outperform their baselines."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lakeward.plans import forecasts, messages, messages_sql, quality, quality_sql
from lakeward.plans.forecasts_sql import RUN_FACTS
from lakeward.sources.tables import get_table_path
from tests.comparing import rows_of, run_sql


def keyed(rows, *key_columns: str) -> dict:
    rows = (
        rows.to_pylist() if hasattr(rows, "to_pylist") else rows.toArrow().to_pylist()
    )
    by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_count_is_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_rank_is_close(
    estimate: float, sorted_values: list, quantile: float, tolerance: float
) -> None:
    min_rank = max(math.floor((quantile - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + tolerance) * len(sorted_values)), len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-6
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-6
    )


def test_approx_active_keys_within_error_bounds(spark, data_dir):
    estimated = keyed(messages.approx_active_keys(spark, data_dir), "topic", "day")
    exact = keyed(run_sql(messages_sql.EXACT_ACTIVE_KEYS, data_dir), "topic", "day")
    assert estimated.keys() == exact.keys()
    for topic_day, row in exact.items():
        assert estimated[topic_day]["messages"] == row["messages"]
        assert_count_is_close(estimated[topic_day]["day_keys"], row["day_keys"])
        assert_count_is_close(estimated[topic_day]["week_keys"], row["week_keys"])


def test_approx_active_keys_ignores_duplicates_and_order_above_sketch_capacity(
    spark, tmp_path
):
    distinct_df = spark.range(200_000).selectExpr(
        "cast(cast(id AS string) AS binary) AS msg_key",
        "'t' AS topic",
        "timestamp_seconds(id) AS msg_ts",
    )
    estimates = []
    for name, df in (
        ("once", distinct_df),
        ("twice", distinct_df.union(distinct_df).repartition(5)),
    ):
        df.write.parquet(get_table_path(str(tmp_path / name), "broker_messages"))
        estimates.append(
            rows_of(
                messages.approx_active_keys(spark, str(tmp_path / name)).drop(
                    "messages"
                )
            )
        )
    assert estimates[0] == estimates[1]
    assert_count_is_close(estimates[0][0][2], 86_400)
    assert_count_is_close(estimates[0][-1][3], 200_000)


def test_approx_delay_percentiles_within_error_bounds(spark, data_dir):
    estimated = keyed(messages.approx_delay_percentiles(spark, data_dir), "day")
    exact = keyed(run_sql(messages_sql.SORTED_DELAYS, data_dir), "day")
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        delays = exact[day]["delays"]
        assert (row["records"], row["max_seconds"]) == (
            len(delays),
            pytest.approx(delays[-1]),
        )
        assert row["p50_seconds"] <= row["p95_seconds"] <= row["p99_seconds"]
        for percentile in (50, 95, 99):
            assert_rank_is_close(
                row[f"p{percentile}_seconds"], delays, percentile / 100, 0.005
            )


def assert_hot_keys_are_found(spark, data_dir):
    hot_keys = keyed(messages.hot_message_keys(spark, data_dir), "topic", "key_token")
    exact = keyed(
        run_sql(messages_sql.EXACT_KEY_COUNTS, data_dir), "topic", "key_token"
    )
    assert {
        key
        for key, row in exact.items()
        if row["messages"] >= 0.01 * row["keyed_messages"]
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        total = exact[key]["keyed_messages"]
        assert row["keyed_messages"] == total
        assert exact[key]["messages"] >= 0.005 * total
        assert abs(row["estimated_messages"] - exact[key]["messages"]) <= math.ceil(
            0.002 * total
        )


def test_detects_hot_keys(spark, data_dir):
    assert_hot_keys_are_found(spark, data_dir)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    key_expr = "CASE WHEN id % 100 < 30 THEN id % 100 WHEN id % 1000 IN (31, 32, 33, 34) THEN -1 ELSE id + 100 END"
    df = spark.range(200_000).selectExpr(
        f"cast(cast({key_expr} AS string) AS binary) AS msg_key", "'t' AS topic"
    )
    df.write.parquet(get_table_path(str(tmp_path), "broker_messages"))
    assert_hot_keys_are_found(spark, str(tmp_path))


def test_approx_column_profile_within_error_bounds(spark, data_dir):
    estimated = keyed(quality.approx_column_profile(spark, data_dir), "column_name")
    exact = keyed(
        run_sql(quality_sql.SORTED_LINEITEM_NUMERIC_VALUES, data_dir), "column_name"
    )
    assert estimated.keys() == exact.keys()
    for name, row in estimated.items():
        values = exact[name]["numbers"]
        assert row["value_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert_count_is_close(row["distinct_estimate"], len(set(values)))
        if values:
            assert_rank_is_close(row["median_estimate"], values, 0.5, 0.01)
        else:
            assert row["median_estimate"] is None


def get_timed_runs(data_dir: str, history: bool) -> dict:
    runs = [
        run
        for run in run_sql(RUN_FACTS, data_dir).to_pylist()
        if run["is_history"] == history
    ]
    metrics_by_run = {
        run["run_id"]: (run["row_count"], run["store_delta_duration"]) for run in runs
    }
    return {
        run_id: metrics
        for run_id, metrics in metrics_by_run.items()
        if None not in metrics
    }


def test_duration_model_scores_every_evaluation_run(spark, data_dir):
    predictions = forecasts.stage_duration_model(spark, data_dir).collect()
    assert {
        row.run_id: (row.row_count, row.actual_seconds) for row in predictions
    } == get_timed_runs(data_dir, history=False)
    for row in predictions:
        assert 0 <= row.predicted_seconds < math.inf
        assert row.is_slow == (row.actual_seconds > 1.5 * row.predicted_seconds)


def test_duration_model_outperforms_constant_rate_baseline(spark, large_sample_dir):
    total_rows, total_seconds = map(
        sum, zip(*get_timed_runs(large_sample_dir, history=True).values())
    )
    predictions = forecasts.stage_duration_model(spark, large_sample_dir).collect()
    model_error = sum(
        abs(row.actual_seconds - row.predicted_seconds) for row in predictions
    )
    assert model_error < sum(
        abs(row.actual_seconds - row.row_count * total_seconds / total_rows)
        for row in predictions
    )


def test_no_training_data_yields_null_duration_and_neutral_risk(spark, sample_dir):
    durations_df = forecasts.stage_duration_model(
        spark, sample_dir, history_until="2000-01-01"
    )
    assert rows_of(durations_df.select("predicted_seconds", "is_slow").distinct()) == [
        (None, False)
    ]
    assert rows_of(
        forecasts.run_failure_risk(spark, sample_dir, "2000-01-01")
        .select("risk")
        .distinct()
    ) == [(0.5,)]


def get_labeled_evaluation_runs(data_dir: str) -> list[dict]:
    runs = run_sql(RUN_FACTS, data_dir).to_pylist()
    return [run for run in runs if not run["is_history"] and run["failed"] is not None]


def test_risk_model_scores_every_evaluation_run(spark, data_dir):
    risks = forecasts.run_failure_risk(spark, data_dir).collect()
    assert {row.run_id: row.failed for row in risks} == {
        run["run_id"]: run["failed"] for run in get_labeled_evaluation_runs(data_dir)
    }
    assert all(0 <= row.risk <= 1 for row in risks)


def compute_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, failed in scores_and_labels if not failed)
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score, failed in scores_and_labels
        if failed
    ]
    return sum(ranks) / len(ranks) / len(negatives)


def test_risk_model_outperforms_single_metric_baselines_and_is_deterministic(
    spark, large_sample_dir, as_if_large
):
    risks = rows_of(forecasts.run_failure_risk(spark, large_sample_dir))
    model_auc = compute_auc([(risk, failed) for _, failed, risk in risks])
    for metric in forecasts.START_METRICS:
        baseline_auc = compute_auc(
            [
                (run[metric] or 0, run["failed"])
                for run in get_labeled_evaluation_runs(large_sample_dir)
            ]
        )
        assert model_auc > max(baseline_auc, 1 - baseline_auc) + 0.02
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows_of(forecasts.run_failure_risk(spark, large_sample_dir)) == risks
