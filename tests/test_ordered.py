"""Compare operators that split a skewed key across tasks with simple reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martflow.operators.history import build_version_history
from martflow.operators.ordered import SlicedWindow
from martflow.operators.throttle import apply_cooldown, first_per_window
from tests.builders import make_df, may
from tests.compare import assert_tables_equal, collect_sorted_rows

EVENT_SCHEMA = "id int, k string, t timestamp_ntz"
WAIT = timedelta(minutes=10)


def make_skewed_rows(values):
    rng = random.Random(5)
    keys = ["hot"] * 12 + [None, "a", "b", "x", "y"]
    return [(rng.choice(keys), n, rng.choice(values)) for n in range(400)]


@pytest.mark.parametrize("slices", [1, 13])
def test_sliced_window_matches_native_window(slices):
    df = make_df("k string, n int, v int", *make_skewed_rows([None, 1, 2, 5]))
    value_col = F.col("v")
    window = Window.partitionBy("k").orderBy("n")
    sliced_window = SlicedWindow.of(df, ["k"], ["n"], slices).annotate(
        totals={"total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    expected_columns = {
        "total": F.coalesce(F.sum(value_col).over(window), F.lit(0)),
        "before": F.lag(value_col).over(window),
        "after": F.lead(value_col).over(window),
    }
    assert_tables_equal(sliced_window.rows, df.withColumns(expected_columns))


def test_hot_key_is_distributed_across_slices():
    df = make_df("k string, n int, v int", *make_skewed_rows([1]))
    sliced_df = SlicedWindow.of(df, ["k"], ["n"], 10).sliced
    assert (
        max(row["count"] for row in sliced_df.groupBy("k", "_slice").count().collect())
        <= 60
    )


@pytest.mark.parametrize(
    "values", [[None, 1, 2], [1] * 40 + [None]], ids=["restless", "steady"]
)
def test_version_history_matches_reference_implementation(values):
    rows = [row for row in make_skewed_rows(values) if row[0]]
    expected = []
    for k, key_rows in groupby(
        sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        versions = [next(group) for _, group in groupby(key_rows, lambda row: row[2])]
        version_ends = [n for _, n, _ in versions[1:]] + [None]
        expected += [
            (k, i + 1, v, n, version_ends[i]) for i, (_, n, v) in enumerate(versions)
        ]

    df_with_duplicates = make_df("k string, n int, v int", *rows, *rows[::3])
    assert (
        collect_sorted_rows(
            build_version_history(df_with_duplicates, "k", ["n"], "n", ["v"], slices=17)
        )
        == expected
    )


@pytest.mark.parametrize("minutes", [5, 400, 6000], ids=["burst", "unbroken", "sparse"])
def test_cooldown_matches_reference_implementation(minutes):
    rng = random.Random(minutes)
    timestamps = [
        may(1) + timedelta(minutes=rng.randrange(minutes)) for _ in range(500)
    ]
    events = [
        (i, rng.choice(["hot", "hot", "hot", "a"]), t) for i, t in enumerate(timestamps)
    ]
    expected, last_emitted = [], {}
    for i, k, t in sorted(events, key=lambda event: (event[2], event[0])):
        if k in last_emitted and t < last_emitted[k][2] + WAIT:
            last_emitted[k][3] += 1
        else:
            last_emitted[k] = [i, k, t, 0]
            expected.append(last_emitted[k])

    result_df = apply_cooldown(
        make_df(EVENT_SCHEMA, *events), "k", "t", "id", WAIT, slices=7
    )
    assert collect_sorted_rows(result_df) == sorted(map(tuple, expected))


def test_suppressed_events_do_not_extend_cooldown_and_windows_are_tumbling():
    timestamps = [may(1, 0, 5), may(1, 0, 5), may(1, 0, 14, 59, 999_999), may(1, 0, 15)]
    events_df = make_df(
        EVENT_SCHEMA, *[(i, "job", t) for i, t in enumerate(timestamps)]
    )
    cooldown_df = apply_cooldown(events_df, "k", "t", "id", WAIT)
    per_window_df = first_per_window(events_df, "k", "t", "id", WAIT)
    assert collect_sorted_rows(cooldown_df, "id", "suppressed_count") == [
        (0, 2),
        (3, 0),
    ]
    assert collect_sorted_rows(per_window_df, "id", "suppressed_count") == [
        (0, 1),
        (2, 1),
    ]
