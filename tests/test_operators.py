import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.functions.clock import DAY
from martflow.operators import checks, coverage, diff, intervals, merge, ranking
from martflow.operators.freshness import evaluate_freshness_gate
from martflow.operators.intervals import Interval
from martflow.operators.percentiles import percentiles_from_histogram
from martflow.operators.turnover import compute_key_turnover
from tests.builders import evaluate, make_df, may, may_day
from tests.compare import collect_sorted_rows

KEY_VALUE_SCHEMA = "k string, v int"
SPAN_SCHEMA = "k string, start timestamp_ntz, end timestamp_ntz"


def test_latest_per_key_keeps_entire_row_including_nulls():
    df = make_df(
        "v int, k string, n int",
        (1, "a", 1),
        (None, "a", 2),
        (3, None, 1),
        (3, None, 1),
    )
    assert collect_sorted_rows(merge.latest_per_key(df, ["k"], ["n"])) == [
        (None, "a", 2),
        (3, None, 1),
    ]


def test_upsert_updates_and_inserts_idempotently():
    batch_df = make_df(KEY_VALUE_SCHEMA, ("b", None), ("c", 1))
    merged_df = merge.upsert_by_key(
        make_df(KEY_VALUE_SCHEMA, ("a", 1), ("b", 9)), batch_df, "k"
    )
    assert collect_sorted_rows(merged_df) == [("a", 1), ("b", None), ("c", 1)]
    assert collect_sorted_rows(
        merge.upsert_by_key(merged_df, batch_df, "k")
    ) == collect_sorted_rows(merged_df)


@pytest.mark.parametrize("broadcast", [False, True])
def test_versioned_upsert_keeps_target_row_only_if_strictly_newer(broadcast):
    schema = f"{KEY_VALUE_SCHEMA}, side string"
    target_df = make_df(
        schema, *[(k, v, "old") for k, v in dict(a=1, b=2, c=3, d=None).items()]
    )
    batch_df = make_df(schema, *[(k, 2, "new") for k in "abcde"])
    merged_df = merge.upsert_by_key(
        target_df, batch_df, "k", F.col("v"), broadcast_keys=broadcast
    )
    assert [side for _, side in collect_sorted_rows(merged_df, "k", "side")] == [
        "new",
        "new",
        "old",
        "new",
        "new",
    ]


def test_replace_by_key_is_null_safe_and_deletes_stale_keys():
    target_df = make_df(KEY_VALUE_SCHEMA, (None, 1), ("a", 1), ("b", 1))
    updates_df = make_df(KEY_VALUE_SCHEMA, (None, 2))
    assert collect_sorted_rows(merge.replace_by_key(target_df, updates_df, ["k"])) == [
        (None, 2),
        ("a", 1),
        ("b", 1),
    ]
    stale_keys_df = make_df("k string", (None,), ("a",))
    assert collect_sorted_rows(
        merge.replace_by_key(target_df, updates_df, ["k"], stale_keys_df)
    ) == [(None, 2), ("b", 1)]


def test_intervals_are_half_open():
    just_before_end = may(2) - timedelta(microseconds=1)
    df = make_df(
        "t timestamp_ntz, v int",
        (may(1), 1),
        (just_before_end, 2),
        (may(2), 3),
        (None, 4),
    )
    first_day = Interval(may(1), may(2))
    assert collect_sorted_rows(
        intervals.filter_by_interval(df, "t", first_day), "v"
    ) == [(1,), (2,)]
    filtered_df = intervals.filter_by_interval(df, "t", first_day, "v = 2 OR v = 3")
    assert collect_sorted_rows(filtered_df, "v") == [(2,)]


def test_empty_interval_is_rejected():
    with pytest.raises(ValueError, match="end after"):
        Interval(may(1), may(1))


def test_interval_steps_include_partial_last_step():
    assert evaluate(Interval(may(1), may(2, 1)).steps(DAY), "n int", (0,)) == [
        [may(1), may(2)]
    ]


def test_covered_days_and_gaps_handle_overlapping_and_invalid_intervals():
    spans_df = make_df(
        SPAN_SCHEMA,
        ("a", may(1, 6), may(2, 12)),
        ("a", may(2, 12), may(3, 6)),
        ("a", may(2), may(2, 1)),
        ("a", may(5), may(20)),
        ("a", may(5), may(3)),
        ("b", may(4), may(4)),
    )
    covered_days_df = intervals.find_fully_covered_days(
        spans_df, ["k"], "start", "end", "day"
    )
    assert collect_sorted_rows(covered_days_df) == [
        ("a", may_day(day)) for day in (2, *range(5, 20))
    ]
    assert collect_sorted_rows(
        intervals.find_gaps(spans_df, ["k"], "start", "end", Interval(may(1), may(8)))
    ) == [
        ("a", may(1), may(1, 6), 6.0),
        ("a", may(3, 6), may(5), 42.0),
        ("b", may(1), may(8), 168.0),
    ]


def test_freshness_gate_is_strict_and_counts_rows_without_upper_bound():
    df = make_df("t timestamp_ntz", *zip([may(1), may(2, 5), may(4), None]))
    gates_df = evaluate_freshness_gate(
        df, "t", Interval(may(2), may(5)), DAY, [1, 2], own=F.lit(True)
    )
    assert collect_sorted_rows(
        gates_df, "interval_start", "min_rows", "new_rows", "own", "is_fresh"
    ) == [
        (may(2), 1, 2, 1, True),
        (may(2), 2, 2, 1, True),
        (may(3), 1, 1, 0, True),
        (may(3), 2, 1, 0, False),
        (may(4), 1, 1, 1, False),
        (may(4), 2, 1, 1, False),
    ]


def test_percentiles_match_numpy():
    rng = random.Random(3)
    groups = {
        str(n): [rng.randrange(-20, 50) for _ in range(n)]
        for n in (1, 2, 3, 20, 21, 900)
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [
        (None, None)
    ]
    histogram_df = make_df(KEY_VALUE_SCHEMA, *rows).groupBy("k", "v").count()
    fractions = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    result_df = percentiles_from_histogram(
        histogram_df, ["k"], "v", "count", fractions, ["count"]
    )
    actual = {k: stats for k, *stats in result_df.collect()}
    assert actual.pop(None) == [1, None, None, None, None]
    for k, values in groups.items():
        expected = [len(values) + 1, *np.quantile(values, list(fractions.values()))]
        assert actual[k] == pytest.approx(expected)


def test_spine_join_matches_left_joins_onto_key_spine():
    left_df = make_df("k string, x int", ("a", 1), ("b", None))
    right_df = make_df("k string, y int", ("b", 2), ("c", 3))
    spine_df = coverage.build_key_spine([left_df, right_df], ["k"])
    joined_df = spine_df.join(left_df, "k", "left").join(right_df, "k", "left")
    expected = [("a", 1, None), ("b", None, 2), ("c", None, 3)]
    assert (
        collect_sorted_rows(coverage.spine_join([left_df, right_df], ["k"]))
        == collect_sorted_rows(joined_df)
        == expected
    )


def test_key_turnover_tracks_keys_across_loads():
    df = make_df(
        "k string, load int",
        ("old", 1),
        ("new", 1),
        ("new", 1),
        ("new", 2),
        ("late", 2),
    )
    turnover_df = compute_key_turnover(
        df, make_df("k string", ("old",), ("idle",)), "k", "load"
    )
    assert collect_sorted_rows(turnover_df) == [(1, 1, 1, 1), (2, 1, 1, 2)]


def test_row_checks_return_violations():
    df = make_df(KEY_VALUE_SCHEMA, ("a", 1), ("a", None), ("", 2), (None, None))
    assert collect_sorted_rows(checks.find_missing_values(df, ["k"], ["k", "v"])) == [
        (None, "k"),
        (None, "v"),
        ("a", "v"),
    ]
    assert collect_sorted_rows(checks.find_duplicate_keys(df, ["k"])) == [("a", 2)]
    assert collect_sorted_rows(checks.find_unaccepted_values(df, "k", ["a"])) == [
        ("", 2)
    ]
    assert collect_sorted_rows(
        checks.find_orphans(df, make_df("k string", ("a",), (None,)), "k")
    ) == [("", 2)]


def test_expectations_count_failures_for_each_check_type():
    df = make_df(
        KEY_VALUE_SCHEMA,
        ("a", 1),
        ("a", -1),
        ("a", 1),
        ("b", None),
        (None, 1),
        (None, 1),
    )
    expectations = checks.Expectations(
        ["k"], ["k"], {"k": ["a", "b"]}, {"sign": F.col("v") > 0}
    )
    assert collect_sorted_rows(expectations.report(df, "m")) == [
        ("m", "k", "accepted_values", 6, 0, True),
        ("m", "k", "not_null", 6, 2, False),
        ("m", "k", "unique", 6, 1, False),
        ("m", "sign", "rule", 6, 1, False),
    ]
    assert set(
        collect_sorted_rows(
            expectations.report(make_df(KEY_VALUE_SCHEMA), "m"), "failures", "passed"
        )
    ) == {(0, True)}


def test_diffs_are_bidirectional_and_null_safe():
    before_df = make_df(
        KEY_VALUE_SCHEMA, (None, None), (None, None), ("changed", 1), ("lost", 1)
    )
    after_df = make_df(KEY_VALUE_SCHEMA, (None, None), ("changed", None))
    assert collect_sorted_rows(diff.snapshot_diff(before_df, after_df)) == [
        ("added_or_changed", "changed", None),
        ("lost_or_changed", "changed", 1),
        ("lost_or_changed", "lost", 1),
    ]
    assert collect_sorted_rows(diff.snapshot_diff(before_df, after_df, ["v"])) == [
        ("lost_or_changed", "lost")
    ]
    assert collect_sorted_rows(
        diff.diff_counts(*map(diff.fingerprints, (before_df, after_df)))
    ) == [(4, 2, 2, 1)]


def test_fingerprints_do_not_collide_on_nulls_or_delimiters():
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    assert diff.fingerprints(
        make_df("x string, y string", *pairs)
    ).distinct().count() == len(pairs)


def test_get_latest_rows_sorts_nulls_last():
    unordered_rows = [(None, "a"), (may_day(1), None), (may_day(1), "b"), (None, "b")]
    df = make_df("d date, k string", *unordered_rows)
    assert collect_sorted_rows(
        ranking.get_latest_rows(df, "d", ["k"], 3), "row_no", "d", "k"
    ) == [
        (1, may_day(1), "b"),
        (2, may_day(1), None),
        (3, None, "a"),
    ]


def test_covering_sample_includes_rare_cases_regardless_of_input_order():
    rows = [("rare" if v == 77 else "common", v) for v in range(300)]
    cases = [F.col("v") == 5, F.col("v") < 0]
    forward_sample, reversed_sample = (
        collect_sorted_rows(
            ranking.covering_sample(
                make_df(KEY_VALUE_SCHEMA, *input_rows), ["v"], cases, "k", 4
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_sample == reversed_sample
    assert len(set(forward_sample)) == 4
    assert {("common", 5), ("rare", 77)} <= set(forward_sample)
