"""Top-N selection and deterministic sampling for manual inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import date_literal


def get_latest_rows(
    df: DataFrame, date_col: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows, numbered from 1 in ``row_no``. Nulls always sort last."""
    order_by = [
        F.col(date_col).desc_nulls_last(),
        *[F.col(name).asc_nulls_last() for name in tiebreakers],
    ]
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def filter_latest_days(df: DataFrame, date_col: str, n: int) -> DataFrame:
    """Filter to the latest ``n`` dates, which always contain a daily table's latest ``n`` rows."""
    days = (
        df.select(date_col)
        .distinct()
        .orderBy(F.col(date_col).desc_nulls_last())
        .take(n)
    )
    cutoff = days[-1][0] if days else None
    return df if cutoff is None else df.where(F.col(date_col) >= date_literal(cutoff))


def covering_sample(
    df: DataFrame,
    keys: Sequence[str],
    cases: Sequence[Column],
    varying_col: str,
    sample_size: int,
) -> DataFrame:
    """Return a deterministic sample covering each case and two values of ``varying_col``, if any.

    Rows are selected by a hash of their key, so the result does not depend on input order.
    """
    if sample_size < len(cases) + 2:
        raise ValueError(
            f"a sample of {sample_size} may be too small to hold all cases"
        )
    key_hash = F.sha2(
        F.to_json(F.array(*[F.col(key).cast("string") for key in keys])), 256
    )
    required_hashes = df.agg(
        *[F.min(F.when(case, key_hash)) for case in cases],
        F.min_by(key_hash, F.struct(varying_col, key_hash)),
        F.max_by(key_hash, F.struct(varying_col, key_hash)),
    ).first()
    is_required = key_hash.isin([digest for digest in required_hashes if digest])
    return df.orderBy(is_required.desc(), key_hash).limit(sample_size)
