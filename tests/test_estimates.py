"""Tests for plans checked against bounds rather than exact results: sketches, samples and forecasts."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from martflow.files import Folder
from martflow.models.forecasts import ForecastModel, OverdueRisk, ResolutionTime
from martflow.plans import (
    cross_source_sql,
    daily,
    daily_sql,
    feeds,
    feeds_sql,
    forecasts,
    quality,
)
from martflow.plans.inputs import PlanInputs
from tests.builders import may_day
from tests.compare import collect_sorted_rows, run_sql

SPLIT = datetime(2026, 6, 1)


@pytest.fixture(params=["large", "awkward"])
def tables(request, data_root, awkward_tables):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_tables


def index_by_key(table, num_key_columns):
    return {tuple(row.values())[:num_key_columns]: row for row in table.to_pylist()}


def test_approx_percentiles_are_within_one_percent_rank_error(spark, tables):
    estimates = index_by_key(daily.approx_complaints_daily(spark, tables).toArrow(), 3)
    exact = index_by_key(run_sql(daily_sql.RESOLUTION_MINUTES_BY_KEY, tables), 3)
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        for name in ("complaint_count", "closed_count", "pct_overdue"):
            assert estimate[name] == exact[key][name]
        minutes = exact[key]["minutes"]
        for name, p in (
            ("median_resolution_minutes", 0.5),
            ("p95_resolution_minutes", 0.95),
        ):
            if not minutes:
                assert estimate[name] is None
                continue
            last_index = len(minutes) - 1
            low = math.floor((p - 0.01) * last_index)
            high = math.ceil((p + 0.01) * last_index)
            assert minutes[low] <= estimate[name] <= minutes[high]


def test_approx_key_counts_are_within_five_percent(spark, tables):
    estimates = index_by_key(feeds.approx_feed_key_counts(spark, tables).toArrow(), 2)
    exact = index_by_key(run_sql(feeds_sql.EXACT_FEED_KEY_COUNTS, tables), 2)
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert estimate["rows_keyed"] == exact[key]["rows_keyed"]
        for name in ("day_keys", "keys_so_far"):
            assert estimate[name] == pytest.approx(exact[key][name], rel=0.05, abs=2)


def test_reconciliation_sample_includes_each_coverage_case(spark, tables):
    sample = index_by_key(quality.reconciliation_sample(spark, tables).toArrow(), 2)
    mart = index_by_key(run_sql(cross_source_sql.CROSS_SOURCE_DAILY, tables), 2)
    assert len(sample) == 10
    assert all(row.items() <= mart[key].items() for key, row in sample.items())

    boroughs = {borough for _, borough in sample}
    coverage_flags = [
        [row[name] for name in row if name.endswith("_covered")]
        for row in sample.values()
    ]
    counts = [
        row[name] for row in sample.values() for name in row if name.endswith("_count")
    ]
    assert "Unknown" in boroughs and len(boroughs) >= 2
    assert set(map(all, coverage_flags)) == {True, False}
    assert 0 in counts


def held_out(complaints, predictions, statistic):
    """Return labeled holdout complaints with predictions and a per-type baseline from the training set."""
    train_pdf = complaints[
        (complaints.created_date < SPLIT) & (complaints.outcome >= 0)
    ]
    holdout_pdf = complaints[complaints.created_date >= SPLIT]
    assert sorted(predictions.unique_key) == sorted(holdout_pdf.unique_key)
    baseline = holdout_pdf.complaint_type.map(
        train_pdf.groupby("complaint_type").outcome.agg(statistic)
    )
    scored = holdout_pdf.assign(
        usual=baseline.fillna(train_pdf.outcome.agg(statistic))
    ).merge(predictions)
    np.testing.assert_array_equal(scored.outcome, scored[predictions.columns[1]])
    return scored[scored.outcome >= 0]


def test_overdue_risk_model_beats_per_type_rate_baseline(spark, city_tables):
    predictions = forecasts.overdue_risk_model(spark, city_tables).toPandas()
    complaints = pd.read_parquet(f"{city_tables}/landed_complaints.parquet").dropna(
        subset="due_date"
    )
    overdue = (
        (complaints.closed_date > complaints.due_date)
        .astype(float)
        .where(complaints.closed_date.notna())
    )
    scored = held_out(complaints.assign(outcome=overdue), predictions, "mean")
    assert predictions.risk.between(0, 1).all()
    model_mse, baseline_mse = (
        ((scored[name] - scored.outcome) ** 2).mean() for name in ("risk", "usual")
    )
    assert model_mse < baseline_mse


def test_resolution_time_model_beats_per_type_median_baseline(spark, city_tables):
    predictions = forecasts.resolution_time_model(spark, city_tables).toPandas()
    complaints = pd.read_parquet(f"{city_tables}/landed_complaints.parquet")
    duration = complaints.closed_date.dt.floor(
        "min"
    ) - complaints.created_date.dt.floor("min")
    scored = held_out(
        complaints.assign(outcome=duration.dt.total_seconds() / 60),
        predictions,
        "median",
    )
    assert predictions.predicted_minutes.between(0, np.inf, inclusive="left").all()
    model_log_mae, baseline_log_mae = (
        (np.log1p(scored[name]) - np.log1p(scored.outcome)).abs().mean()
        for name in ("predicted_minutes", "usual")
    )
    assert model_log_mae < baseline_log_mae


@pytest.mark.parametrize(
    "forecast", [OverdueRisk(), ResolutionTime()], ids=["risk", "time"]
)
class TestForecasts:
    def test_predictions_are_unchanged_by_row_order_and_save_load(
        self, spark, awkward_tables, tmp_path, forecast
    ):
        complaints_df = PlanInputs(spark, awkward_tables).complaints()
        split = may_day(4)
        train_df = complaints_df.where("complaint_type IS DISTINCT FROM 'noise'")
        folder = Folder(spark, str(tmp_path))
        forecast.fit(train_df.repartition(7), split).save(folder)
        actual_df = forecast.predict(complaints_df, ForecastModel.load(folder), split)
        expected_df = forecast.predict(
            complaints_df, forecast.fit(train_df, split), split
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
        assert (
            actual_df.count() == actual_df.dropna(subset=forecast.predicted).count() > 0
        )

    def test_empty_training_set_gives_null_predictions(
        self, spark, awkward_tables, forecast
    ):
        complaints_df = PlanInputs(spark, awkward_tables).complaints()
        model = forecast.fit(complaints_df.limit(0), may_day(4))
        predictions = forecast.predict(complaints_df, model, may_day(4))
        assert set(collect_sorted_rows(predictions, forecast.predicted)) == {(None,)}
