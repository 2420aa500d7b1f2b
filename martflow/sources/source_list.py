"""Load source configuration from a table or file, so adding a source needs no code changes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from martflow.sources.source import InvalidSourceError, Source, StagedColumn

# Maps each required config key to its ``Source`` attribute.
_REQUIRED_SETTINGS = {
    "source_name": "name",
    "feed_table": "feed",
    "primary_key": "key",
    "freshness_field": "freshness_field",
    "asset_uri": "asset",
}
_OPTIONAL_SETTINGS = (
    "url",
    "schedule",
    "where_filter",
    "soft_fail",
    "day_field",
    "min_new_rows",
    "columns",
)


def sources_from_entries(entries: Iterable[Mapping[str, Any]]) -> list[Source]:
    """Build sources sorted by name. Raise on missing or unknown settings and duplicate names."""
    sources = sorted(map(_source, entries), key=lambda source: source.name)
    duplicates = [
        name for name, count in Counter(s.name for s in sources).items() if count > 1
    ]
    if duplicates:
        raise InvalidSourceError(f"source names must be unique: {duplicates}")
    return sources


def sources_from_table(
    configs: DataFrame, feed_defaults: Mapping[str, Mapping[str, Any]] | None = None
) -> list[Source]:
    """Build one source per config row. ``feed_defaults`` supplies additional settings per feed."""
    entries = (row.asDict() for row in configs.collect())
    return sources_from_entries(
        {**(feed_defaults or {}).get(e["feed_table"], {}), **e} for e in entries
    )


def sources_from_yaml(text: str) -> list[Source]:
    """Parse the sources listed under ``sources`` in a YAML or JSON document. Requires PyYAML."""
    import yaml

    return sources_from_entries((yaml.safe_load(text) or {}).get("sources") or [])


def _source(entry: Mapping[str, Any]) -> Source:
    settings = {key: value for key, value in entry.items() if value is not None}
    missing = sorted(_REQUIRED_SETTINGS.keys() - settings.keys())
    unknown = sorted(settings.keys() - {*_REQUIRED_SETTINGS, *_OPTIONAL_SETTINGS})
    if missing or unknown:
        name = settings.get("source_name", "an entry")
        raise InvalidSourceError(
            f"{name}: missing settings {missing}, unknown settings {unknown}"
        )
    settings["columns"] = tuple(
        map(_parse_staged_column, settings.get("columns", {}).items())
    )
    return Source(
        **{_REQUIRED_SETTINGS.get(key, key): value for key, value in settings.items()}
    )


def _parse_staged_column(entry: tuple[str, str | Mapping[str, Any]]) -> StagedColumn:
    """Parse ``name: type``, or ``name:`` with any of ``field``, ``type`` and ``required``."""
    name, settings = entry
    settings = {"type": settings} if isinstance(settings, str) else settings
    if unknown := sorted(settings.keys() - {"field", "type", "required"}):
        raise InvalidSourceError(f"column {name}: unknown settings {unknown}")
    return StagedColumn(name, **{"field": name, **settings})
