from dataclasses import replace

import pytest

from martflow.functions.clock import DAY, HOUR
from martflow.sources.city import COMPLAINTS, NOISE
from martflow.sources.source import InvalidSourceError
from martflow.sources.source_list import sources_from_entries, sources_from_yaml
from tests.builders import as_json, complaint, may, make_feed_batch
from tests.compare import collect_sorted_rows

ENTRY = {
    "source_name": "ferries",
    "feed_table": "ferry_feed",
    "primary_key": "sailing",
    "freshness_field": "left_at",
    "asset_uri": "raw_raw_ferries",
}


def test_empty_key_is_valid_only_for_envelope_sources():
    feed = make_feed_batch(
        1, *map(complaint, ["a", "", " ", 0, None]), "not json", None
    )
    assert collect_sorted_rows(COMPLAINTS.extract(feed), "unique_key") == [
        (" ",),
        ("0",),
        ("a",),
    ]
    assert collect_sorted_rows(NOISE.extract(feed), "unique_key") == [
        ("",),
        (" ",),
        ("0",),
        ("a",),
    ]


def test_update_timestamp_field_precedence_differs_by_source_type():
    feed = make_feed_batch(
        1,
        complaint("both", updated=may(1), updated_at=may(2)),
        complaint("empty", updated=may(1), updated_at=""),
        complaint("unreadable", updated=may(1), updated_at="n/a"),
    )
    assert set(collect_sorted_rows(COMPLAINTS.extract(feed), "updated_at")) == {
        (may(1),)
    }
    freshness = dict(
        collect_sorted_rows(NOISE.extract(feed), "unique_key", "freshness_at")
    )
    assert freshness == {"both": may(2), "empty": may(1), "unreadable": None}


def test_unparseable_timestamp_is_null_but_preserved_in_raw_payload():
    record = complaint("a", due_date="n/a", unheard_of=[1])
    extracted_df = COMPLAINTS.extract(make_feed_batch(1, record))
    assert collect_sorted_rows(extracted_df, "due_date", "raw") == [
        (None, as_json(record))
    ]


def test_filter_matches_exact_value_regardless_of_json_escaping():
    other_types = ["noise", "Noise ", "Noise - Street", None]
    feed = make_feed_batch(
        1,
        complaint("plain"),
        as_json(complaint("escaped")).replace("Noise", "No\\u0069se"),
        *[
            complaint("other", complaint_type=value, descriptor="Noise")
            for value in other_types
        ],
    )
    assert collect_sorted_rows(NOISE.extract(feed), "unique_key") == [
        ("escaped",),
        ("plain",),
    ]


def test_filter_supports_multiple_predicates_and_unquoted_values():
    source = replace(NOISE, where_filter="status='a OR b' OR level='3'")
    feed = make_feed_batch(
        1, complaint("1", status="a OR b"), complaint("2", level=3), complaint("3")
    )
    assert collect_sorted_rows(source.extract(feed), "unique_key") == [("1",), ("2",)]


@pytest.mark.parametrize(
    "text", ["a = 'x'", "a='x' AND b='y'", "a='x' or b='y'", "a='x'\n", "1=1"]
)
def test_rejects_unsupported_filter_syntax(text):
    with pytest.raises(InvalidSourceError):
        replace(NOISE, where_filter=text).filter_tests()


def test_loads_sources_from_yaml():
    settings = "".join(f"\n    {name}: {value}" for name, value in ENTRY.items())
    (source,) = sources_from_yaml(f'sources:\n  - schedule: "@hourly"{settings}')
    assert (source.step, source.target_table) == (HOUR, "raw_raw_ferries.records")
    assert sources_from_yaml("") == []


def test_unset_settings_use_defaults():
    (source,) = sources_from_entries([{**ENTRY, "schedule": None, "soft_fail": None}])
    assert (source.step, source.soft_fail) == (DAY, False)


@pytest.mark.parametrize(
    "entries",
    [[{**ENTRY, "primary_key": None}], [{**ENTRY, "softfail": True}], [ENTRY, ENTRY]],
)
def test_rejects_invalid_source_list(entries):
    with pytest.raises(InvalidSourceError):
        sources_from_entries(entries)
