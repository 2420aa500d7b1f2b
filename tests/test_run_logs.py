import json
from datetime import timedelta

from martflow.models import run_logs
from martflow.plans.run_logs import final_failure_alerts
from martflow.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.builders import attempt, make_df, may
from tests.compare import collect_sorted_rows


def attempts(*rows):
    return make_df(SCHEMAS["task_attempts"], *rows)


def test_alerts_only_on_failures_with_no_retries_left():
    failed_attempts = [
        attempt(try_number or 0, try_number=try_number)
        for try_number in (1, 2, 3, 3, None)
    ]
    alerts_df = run_logs.final_failure_alerts(
        attempts(*failed_attempts, attempt(9, state="success"))
    )
    assert collect_sorted_rows(alerts_df, "try_number") == [(None,), (3,)]


def test_each_alert_is_written_as_single_json_line(spark, tmp_path):
    message = 'first line\nsecond "line"\N{LINE SEPARATOR}third'
    write_tables(tmp_path, {"task_attempts": [attempt(1, message=message)]})
    (alert,) = final_failure_alerts(
        spark, tmp_path, outbox=str(tmp_path / "outbox")
    ).collect()
    outbox_text = "".join(
        file.read_text() for file in (tmp_path / "outbox").glob("part-*")
    )
    assert outbox_text.splitlines() == [alert.alert_json]
    assert json.loads(outbox_text) == {
        "event": "task_failed",
        "dag_id": "job",
        "task_id": "load",
        "run_id": "run",
        "try_number": 3,
        "max_tries": 2,
        "data_interval_start": "2026-05-01T00:00:00+00:00",
        "data_interval_end": None,
        "exception_type": None,
        "exception_message": message,
        "log_url": None,
    }


def test_run_is_recovered_if_last_attempt_succeeds_after_failure():
    recovered = [
        attempt(2, 0, try_number=1, run="a"),
        attempt(1, 5, state="success", run="a"),
    ]
    failed_after_success = [
        attempt(3, 0, state="success", run="b"),
        attempt(4, 0, run="b"),
    ]
    attempts_df = attempts(
        *recovered, *recovered, *failed_after_success, attempt(5, state=None, run="c")
    )
    assert collect_sorted_rows(run_logs.summarize_retries(attempts_df)) == [
        ("job", "load", 3, 5, 2, 1, 1)
    ]


def test_soft_fail_skips_on_timeout_but_fails_on_error():
    stale_result = (may(1), None, None)
    timeout = timedelta(hours=6)
    last_polls = {
        ("fresh", "strict"): (timeout, may(1, 1), None, None),
        ("no rows", "strict"): (timeout, may(1, 1), 0, None),
        ("behind", "lenient"): (timeout, *stale_result),
        ("behind", "unlisted"): (timeout, *stale_result),
        ("broken", "lenient"): (timeout, may(1, 1), 5, "Timeout"),
        ("early", "strict"): (timeout - timedelta(microseconds=1), *stale_result),
    }
    polls = []
    for run_key, (elapsed, *poll_result) in last_polls.items():
        polls.append((len(polls), "job", *run_key, may(1), may(2), *stale_result))
        polls.append(
            (len(polls), "job", *run_key, may(1), may(2) + elapsed, *poll_result)
        )
    configs_df = make_df(
        "source_name string, soft_fail boolean", ("lenient", True), ("strict", None)
    )
    outcomes_df = run_logs.classify_stalls(
        make_df(SCHEMAS["sensor_polls"], *polls, *polls), configs_df
    )
    assert collect_sorted_rows(
        outcomes_df, "run_id", "source_name", "outcome", "poll_count"
    ) == [
        ("behind", "lenient", "skipped", 2),
        ("behind", "unlisted", "failed", 2),
        ("broken", "lenient", "failed", 2),
        ("early", "strict", "waiting", 2),
        ("fresh", "strict", "fresh", 2),
        ("no rows", "strict", "failed", 2),
    ]
