"""Check results with no SQL equivalent: estimates against exact values, models against outcomes."""

from datetime import date
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.bank.dormancy_risk import score_dormancy_risk
from ledgerlake.queries import insights, operations, quality
from ledgerlake.queries.inputs import load_cleaned_bank
from ledgerlake.queries.sql.common import BANK_CTES, to_utc
from tests.helpers import assert_rows, at, collect_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def compute_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float(((margins > 0) + (margins == 0) / 2).mean())


def test_approx_region_summary_is_within_tolerance(spark, data_dir):
    columns = "branch_region, total_transactions, unique_accounts, unique_customers"
    exact_rows = sorted(
        collect_rows(
            run_sql(data_dir, f"WITH {BANK_CTES} SELECT {columns} FROM regions")
        )
    )
    approx_rows = sorted(collect_rows(insights.region_summary_approx(spark, data_dir)))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert is_close(actual[2], expected[2]) and is_close(actual[3], expected[3])


def test_approx_column_statistics_are_exact_except_distinct_counts(spark, data_dir):
    transactions = run_sql(data_dir, "FROM bank_transactions")
    profile = collect_rows(quality.column_statistics_approx(spark, data_dir))
    assert [row[0] for row in profile] == transactions.column_names
    for column, row_count, null_count, max_length, distinct_count in profile:
        values = transactions[column].drop_null().to_pylist()
        assert (row_count, null_count) == (
            len(transactions),
            len(transactions) - len(values),
        )
        assert max_length == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert (
            is_close(distinct_count, len(set(values)))
            if values
            else distinct_count == 0
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT executed_by, strftime({to_utc("start_time")}, '%Y-%m'), count(),
            count() FILTER (status = 'FAILED'), max(total_duration_ms), list(total_duration_ms)
        FROM query_history GROUP BY 1, 2
    """
    durations_by_group = {
        row[:5]: row[5] for row in collect_rows(run_sql(data_dir, sql))
    }
    report = collect_rows(operations.query_latency_percentiles(spark, data_dir))
    assert {row[:5] for row in report} == durations_by_group.keys()
    for row in report:
        durations = sorted(
            duration for duration in durations_by_group[row[:5]] if duration is not None
        )
        size = len(durations)
        tolerance = 1 + len(durations) / 100
        for quantile, actual in zip((0.5, 0.95, 0.99), row[5:], strict=True):
            min_rank = max(ceil(quantile * size - tolerance), 1)
            max_rank = floor(quantile * size + tolerance)
            assert actual in (durations[min_rank - 1 : max_rank] or [None])


def test_segment_inertia_does_not_exceed_inflow_quintile_baseline(spark, data_dir):
    segments_df = insights.customer_value_segments(spark, data_dir)
    columns = (
        "customer_id, total_transactions, total_inflow, coalesce(total_outflow, 0)"
    )
    expected = collect_rows(
        run_sql(data_dir, f"WITH {BANK_CTES} SELECT {columns} FROM lifetime")
    )
    assert_rows(segments_df.drop("segment"), *expected)
    rows = np.array(
        sorted(collect_rows(segments_df), key=lambda row: (row[2], row[0]))
    ).reshape(-1, 5)
    assert set(rows[:, 4]) <= set(range(5))
    if len(rows) < 100:
        return

    log_features = np.log1p(rows[:, 1:4])
    segments = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= baseline_inertia


def test_dormancy_risk_predicts_next_quarter_inactivity(spark, data_dir):
    sql = f"""
        WITH {BANK_CTES},
        days AS (SELECT account_id, DATE '2026-01-31' - transaction_date::DATE AS ago FROM fact)
        SELECT account_id, min(ago) FILTER (ago > 0) AS idle,
            count() FILTER (ago BETWEEN -89 AND 0) = 0
        FROM days WHERE account_id IS NOT NULL GROUP BY account_id HAVING idle IS NOT NULL
    """
    scored_df = insights.dormancy_risk_model(spark, data_dir)
    assert_rows(scored_df.drop("risk"), *collect_rows(run_sql(data_dir, sql)))
    _, idle_days, is_dormant, risk = (
        np.array(collect_rows(scored_df), dtype=float).reshape(-1, 4).T
    )
    is_dormant = is_dormant.astype(bool)
    assert ((0 <= risk) & (risk <= 1)).all()
    if min(is_dormant.sum(), (~is_dormant).sum()) >= 100:
        assert (
            compute_auc(risk, is_dormant) >= compute_auc(idle_days, is_dormant) - 0.02
        )
        assert abs(risk.mean() - is_dormant.mean()) <= 0.15


def test_dormancy_risk_has_no_future_data_leakage(spark, medium_data):
    bank = load_cleaned_bank(spark, medium_data)
    scoring_date = date(2026, 1, 31)
    history_df = bank.transactions.filter(F.col("transaction_date") < at("2026-01-31"))
    risk_with_future, risk_without_future = (
        dict(
            collect_rows(
                score_dormancy_risk(bank.accounts, df, scoring_date).select(
                    "account_id", "risk"
                )
            )
        )
        for df in (bank.transactions, history_df)
    )
    assert risk_without_future == pytest.approx(risk_with_future, abs=1e-6)
