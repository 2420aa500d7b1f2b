import json
import sys
import unicodedata
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from martflow.functions import clock, lenient, payloads, text
from martflow.functions.payloads import field, is_json_object, with_json_fields
from tests.builders import evaluate, make_df, may

# This timestamp falls in a DST gap in the test session's time zone.
SKIPPED_TIME = datetime(2026, 3, 8, 2, 30)

# Synthetic inputs that are deliberately malformed or are not JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1,}',
    '{"a": 1} junk',
    '{"a": 1}]',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}],"b":[1',
    '{"a": 1},null],"closed":true} junk',
    '{"a": 1},{}],"b":[1',
    "{1.5: 2}",
    '{"a": 01.5}',
    '{"a": 1.5.5}',
    '{"a": 1.}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1, "b": {"c": tru}}',
    '{"a": "open\n}',
]


def parse_cases(parser, cases):
    return dict(
        zip(cases, evaluate(parser(F.col("t")), "t string", *zip(cases)), strict=True)
    )


@pytest.mark.parametrize("prunable", [False, True])
def test_invalid_json_objects_have_null_fields(prunable):
    parsed_df = with_json_fields(
        make_df("t string", *zip(INVALID_JSON_OBJECTS)), "t", ["a"], prunable=prunable
    )
    assert set(parsed_df.select(is_json_object(), field("a")).collect()) == {
        (False, None)
    }
    assert parsed_df.count() == len(INVALID_JSON_OBJECTS)


def test_extracts_top_level_json_fields_as_strings():
    cases = {
        ' {"a": "caf\\u00e9"}\n': "café",
        '{"a": 70001}': "70001",
        '{"a": true}': "true",
        '{"a": 1.50}': "1.50",
        '{"b": "x\\", 1.50]", "a" : -1e2 }': "-1e2",
        '{"a": -0}': "-0",
        '{"a": 1e400}': "1e400",
        '{"a": 40.123456789012345678901}': "40.123456789012345678901",
        '{"a": "[1.50]"}': "[1.50]",
        '{"a": [1.50, {"b": 2E0}, "3.0"]}': '[1.50,{"b":2E0},"3.0"]',
        json.dumps({"note": '1.5, "' * 40_000})[:-1] + ', "a": 7.0}': "7.0",
        '{"a": [1, {"b": 2}]}': '[1,{"b":2}]',
        '{"a": "first", "a": "last"}': "last",
        '{"a": null}': None,
        '{"b": {"a": 1}}': None,
        "{}": None,
    }
    parsed_df = with_json_fields(make_df("t string", *zip(cases)), "t", ["a"])
    assert (
        dict(parsed_df.where(is_json_object()).select("t", field("a")).collect())
        == cases
    )


def test_numeric_literals_are_preserved_for_any_field_name_and_whitespace():
    names = ["a", ":", '":', '":"', ""]
    whitespace = ["", " ", "\t", "\n", "\r"]
    json_strings = [
        f'{{"b":"c",{json.dumps(name)}{before}:{after}1.50,"d":":"}}'
        for name, before, after in product(names, whitespace, whitespace)
    ]
    parsed_df = with_json_fields(make_df("t string", *zip(json_strings)), "t", names)
    assert set(parsed_df.select(F.coalesce(*map(field, names))).collect()) == {
        ("1.50",)
    }


def test_field_names_are_case_sensitive_and_allow_special_characters():
    record = {
        "key": "1",
        "Key": "2",
        "KEY": "3",
        ":a.b `c`": "4",
        "items": "5",
        "corrupt": "6",
    }
    parsed_df = with_json_fields(
        make_df("t string", (json.dumps(record),)), "t", record
    )
    assert list(parsed_df.select(*map(field, record)).first()) == list(record.values())


def test_json_entries_keep_last_value_for_duplicate_keys():
    df = make_df("t string", ('{"a": 1, "b": null, "a": 2}',), ("[]",))
    rows = payloads.with_json_entries(df, "t", "members").select("members").collect()
    assert [row.members for row in rows] == [[("b", None), ("a", "2")], None]


def test_array_elements_preserve_json_values():
    arrays = [[], [{"b": 1, "a": "é"}], [1, "1", None, [2], '{"a": 1}'], ['{"a": 1}']]
    df = make_df("t string", *zip(map(json.dumps, arrays)))
    rows = payloads.with_json_array_elements(df, "t", "elements").collect()
    assert [[json.loads(element) for element in row.elements] for row in rows] == arrays


def test_array_elements_preserve_numeric_literals():
    elements = ['{"a":40.123456789012345678901,"b":[1e400]}', "1.50", '"1.50"']
    df = make_df("t string", (f"[{', '.join(elements)}]",))
    assert (
        payloads.with_json_array_elements(df, "t", "elements").first().elements
        == elements
    )


def test_array_length_is_null_for_invalid_json_arrays():
    cases = {
        "[]": 0,
        " [1, null] ": 2,
        "[1": None,
        "[1]]": None,
        "[1][2]": None,
        "{}": None,
    }
    cases |= dict.fromkeys(['[1],null],"closed":true} junk', "[1],[2]", "null", None])
    lengths_df = payloads.with_json_array_length(
        make_df("t string", *zip(cases)), "t", "n"
    )
    assert dict(lengths_df.collect()) == cases


def test_parses_timestamps_and_returns_null_for_invalid_input():
    cases = {
        "2026-05-01": may(1),
        " 2026-05-01 10:20:30 ": may(1, 10, 20, 30),
        "2026-05-01T10:20:30.1234569Z": may(1, 10, 20, 30, 123_456),
        "2026-05-01T10:20:30-04:00": may(1, 10, 20, 30),
        "2026-03-08T02:30:00": SKIPPED_TIME,
        **dict.fromkeys(
            ["2026", "2026-5-1", "2026-02-30", "2026-05-01Z", "2026-05-01T10:20", ""]
        ),
        **dict.fromkeys(
            ["2026-05-01T24:00:00", "2026-05-01\n", "\t2026-05-01", "0000-01-01"]
        ),
        None: None,
    }
    assert parse_cases(lenient.read_time, cases) == cases


def test_parses_numbers_and_returns_null_for_invalid_input():
    invalid = [
        "$7.50",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "1\n",
        None,
    ]
    cases = {"7.50": 7.5, " -2 ": -2.0, "+125e-2": 1.25, ".5": 0.5} | dict.fromkeys(
        invalid
    )
    assert parse_cases(lenient.read_number, cases) == cases


def test_integers_round_half_away_from_zero_within_int32_range():
    typical_cases = {
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "0.5": 1,
        "0.49": 0,
        "1e2": 100,
        " 3": 3,
    }
    edge_cases = {
        "2.4999999999999999999": 2,
        "1e-999999999": 0,
        "-2147483648.4": -(2**31),
    }
    invalid = ["2147483647.5", "99999999999", "1e999999999", "n/a", ""]
    cases = typical_cases | edge_cases | dict.fromkeys(invalid)
    assert parse_cases(lenient.read_integer, cases) == cases


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_trimming_preserves_tabs_case_and_inner_spaces():
    cases = {"\u00a0 a  B\u3000": "a  B", "a\t": "a\t", " \u2003": None, "": None}
    assert parse_cases(text.trimmed_or_null, cases) == cases


def test_unknown_categories_map_to_default_label():
    cases = {
        "A B": "A B",
        " a b\u00a0": "A B",
        **dict.fromkeys(["A  B", "A B\t", "", None], "?"),
    }
    assert (
        parse_cases(lambda col: text.normalize_category(col, ["A B"], "?"), cases)
        == cases
    )


def test_folder_labels_are_unique_ignoring_case():
    values = [None, "", " ", "none", "a", "A", "a ", "../a", "é" * 500, "é" * 501]
    labels = parse_cases(text.folder_label, values).values()
    assert len({label.lower() for label in labels}) == len(values)
    assert all(
        len(label) < 120 and label.replace("-", "").isalnum() for label in labels
    )


def test_minute_diff_counts_wall_clock_boundaries():
    cases = {
        (may(1, 10, 0, 59), may(1, 10, 1)): 1,
        (may(1, 10), may(1, 10, 0, 59)): 0,
        (may(1, 10, 1), may(1, 10, 0, 59)): -1,
        (SKIPPED_TIME - timedelta(hours=1), SKIPPED_TIME): 60,
        (datetime(1899, 12, 31, 23, 59, 59), datetime(1900, 1, 1)): 1,
        (may(1), None): None,
    }
    minute_diff = clock.minute_boundaries_between(F.col("a"), F.col("b"))
    assert evaluate(minute_diff, "a timestamp_ntz, b timestamp_ntz", *cases) == list(
        cases.values()
    )


def test_hours_between_returns_fractional_hours():
    interval = (SKIPPED_TIME, SKIPPED_TIME + timedelta(minutes=90, microseconds=36))
    hours = clock.hours_between(F.col("a"), F.col("b"))
    assert evaluate(hours, "a timestamp_ntz, b timestamp_ntz", interval) == [
        5400.000036 / 3600
    ]


def test_window_start_rounds_down():
    cases = {
        SKIPPED_TIME: SKIPPED_TIME,
        may(1, 0, 19, 59, 999_999): may(1, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23, 50),
    }
    start = clock.window_start(F.col("t"), timedelta(minutes=10))
    assert evaluate(start, "t timestamp_ntz", *zip(cases)) == list(cases.values())
    offset_start = clock.window_start(F.col("t"), clock.DAY, origin=may(9, 6))
    assert evaluate(offset_start, "t timestamp_ntz", (may(2, 5),)) == [may(1, 6)]


def test_format_iso_utc_matches_python_isoformat():
    timestamps = [SKIPPED_TIME, may(1, 0, 0, 0, 500_000), may(1, 0, 0, 0, 1)]
    formatted = evaluate(
        clock.format_iso_utc(F.col("t")), "t timestamp_ntz", *zip(timestamps), (None,)
    )
    assert formatted == [
        *[ts.replace(tzinfo=UTC).isoformat() for ts in timestamps],
        None,
    ]


def test_timestamp_literal_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_literal(may(1).replace(tzinfo=UTC))
