"""Normalize category labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trimmed_or_null(text: Column) -> Column:
    """Trim leading and trailing space separators, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(SPACE_SEPARATORS)), F.lit(""))


def normalize_category(
    text: Column, allowed: Sequence[str], default: str = "Unknown"
) -> Column:
    """Trim and uppercase a label, mapping nulls and values not in ``allowed`` to ``default``."""
    normalized = F.upper(F.btrim(text, F.lit(SPACE_SEPARATORS)))
    is_allowed = text.isin(*allowed)
    return (
        F.when(is_allowed, text)
        .when(normalized.isin(*allowed), normalized)
        .otherwise(default)
    )


def folder_label(text: Column) -> Column:
    """Build a short, readable directory name that is unique per value on any file system."""
    slug = F.substring(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", "-")), 1, 40)
    return F.coalesce(F.concat(slug, F.lit("-"), F.sha2(text, 224)), F.lit("none"))
