"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from martflow.jobs.ingest import apply_feed, cache_parsed_feed
from martflow.models import activity, cross_source, daily, staging
from martflow.operators import merge
from martflow.operators.intervals import filter_by_interval
from martflow.plans.inputs import PERIOD, PlanInputs
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, TRIPS
from tests.builders import complaint, may, may_day, make_feed_batch


@pytest.fixture
def inputs(spark, city_tables):
    return PlanInputs(spark, city_tables)


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
        return plan

    return get_formatted_plan


def shuffle_keys(plan):
    exchanges = re.findall(r"hashpartitioning\((.*)\)", plan)
    return [re.findall(r"(\w+)#\d+", keys) for keys in exchanges]


def columns_read(plan):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", fields) for fields in scans]


def test_daily_mart_preaggregates_by_key_and_value_before_final_shuffle(
    inputs, explain
):
    plan = explain(daily.complaints_daily(inputs.complaints()))
    preagg_keys, final_keys = shuffle_keys(plan)
    assert (len(preagg_keys), final_keys) == (len(daily.KEYS) + 1, list(daily.KEYS))
    required_columns = [
        "created_date",
        "closed_date",
        "complaint_type",
        "borough",
        "due_date",
    ]
    assert columns_read(plan) == [required_columns]


def test_feed_is_parsed_once_and_partially_aggregated_before_single_shuffle(
    inputs, explain
):
    plan = explain(NOISE.last_deliveries(inputs.feed(NOISE), PERIOD))
    assert plan.count("from_json(") == 1
    assert shuffle_keys(plan) == [["unique_key"]]
    assert "partial_max_by" in plan


def test_cached_feed_is_not_reparsed_per_source(inputs, explain):
    with cache_parsed_feed(inputs.feed(NOISE), [COMPLAINTS, NOISE]) as parsed:
        for source in (COMPLAINTS, NOISE):
            assert "from_json" not in explain(source.last_deliveries(parsed, PERIOD))


def test_rollup_of_three_sources_uses_single_shuffle(inputs, explain):
    plan = explain(activity.daily_rollup(inputs.activity()))
    assert shuffle_keys(plan) == [["source_name", *activity.MART_KEYS]]
    assert plan.count("from_json(") == 2
    assert columns_read(plan)[0] == ["created_date", "borough", "_loaded_at"]


def test_watermark_filter_is_pushed_down_only_to_its_source(inputs, explain):
    (watermark_filter,) = cross_source.build_watermark_filters(
        {CRASHES.name: may(9)}, "_loaded_at"
    ).values()
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explain(inputs.activity().where(watermark_filter))
    )
    assert "GreaterThanOrEqual(_loaded_at" in pushed_filters


def test_interval_filter_is_pushed_down(inputs, explain):
    plan = explain(filter_by_interval(inputs.landed(COMPLAINTS), "updated_at", PERIOD))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(updated_at.*LessThan\(updated_at", plan
    )


def test_selecting_trip_date_prunes_payload_column(inputs, explain):
    plan = explain(staging.stage_trips(inputs.landed(TRIPS)).select("trip_date"))
    assert columns_read(plan) == [["freshness_at"]]


@pytest.mark.parametrize("limit, hinted", [(10**6, True), (100, False)])
def test_semi_join_broadcasts_ids_only_within_size_limit(
    spark, monkeypatch, capsys, limit, hinted
):
    monkeypatch.setattr(merge, "BROADCAST_LIMIT_BYTES", limit)
    matched_df = merge.semi_join_on_id(spark.range(100), spark.range(90, 110), "id")
    matched_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert matched_df.count() == 10


def test_reading_by_date_lists_only_matching_partition_files(warehouse):
    apply_feed(
        warehouse,
        COMPLAINTS,
        make_feed_batch(1, *[complaint(day, day) for day in (1, 2, 3)]),
    )
    landing = warehouse.landing(COMPLAINTS)
    assert len(landing.read([may_day(2)]).inputFiles()) == 1
    assert len(landing.read_since(may_day(2)).inputFiles()) == 2
