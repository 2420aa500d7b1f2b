"""Data quality checks. Each returns its violations, so no rows or zero failures means a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.reshape import aggregate_to_rows

REPORT_SCHEMA = """
    model string, column_name string, check_name string, rows_checked bigint, failures bigint,
    passed boolean
"""


def find_rule_violations(
    df: DataFrame,
    keys: Sequence[str | Column],
    rules: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Return one row per input row and rule that evaluates to false, named in ``label_col``."""
    violations = F.array(*[F.when(~rule, F.lit(name)) for name, rule in rules.items()])
    return df.select(*keys, F.explode(violations).alias(label_col)).where(
        F.col(label_col).isNotNull()
    )


def find_missing_values(
    df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with the column's name in ``column_name``."""
    rules = {name: F.col(name).isNotNull() for name in columns}
    return find_rule_violations(df, keys, rules, "column_name")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count and any ``extra_aggs``. Nulls compare equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.where(F.col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``column`` is non-null and not in ``accepted``."""
    return df.where(~F.col(column).isin(*accepted))


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null key has no match in ``parent``."""
    return child.where(F.col(key).isNotNull()).join(
        parent.select(key), key, "left_anti"
    )


@dataclass(frozen=True)
class Expectations:
    """A table's constraints: unique key, non-null columns, accepted values and row-level rules."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rules: Mapping[str, Column] = field(default_factory=dict)

    def report(self, df: DataFrame, model: str) -> DataFrame:
        """Return one row per check with its failure count, computed in a single table scan.

        Failures are counted in rows, except for ``unique``, which counts duplicate keys. All-null
        keys are ignored by ``unique`` and left to ``not_null``.
        """
        predicates = self._failing()
        per_key = df.groupBy(*self.unique).agg(
            F.count("*").alias("_rows"),
            *[
                F.count_if(fails).alias(f"_failed_{i}")
                for i, fails in enumerate(predicates.values())
            ],
        )
        failures = {
            check: _sum_or_zero(f"_failed_{i}") for i, check in enumerate(predicates)
        }
        if self.unique:
            has_key = F.coalesce(
                *[F.col(name).cast("string") for name in self.unique]
            ).isNotNull()
            failures[", ".join(self.unique), "unique"] = F.count_if(
                has_key & (F.col("_rows") > 1)
            )

        results = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.lit(check).alias("check_name"),
                _sum_or_zero("_rows").alias("rows_checked"),
                count.alias("failures"),
                (count == 0).alias("passed"),
            )
            for (column, check), count in failures.items()
        ]
        return aggregate_to_rows(per_key, [], results)

    def row_passes(self) -> Column:
        """Return whether a row passes all row-level checks. Uniqueness is not checked."""
        return ~F.array_max(F.array(F.lit(False), *self._failing().values()))

    def _failing(self) -> dict[tuple[str, str], Column]:
        predicates = {
            (name, "not_null"): F.col(name).isNull() for name in self.not_null
        }
        for name, values in self.accepted.items():
            predicates[name, "accepted_values"] = ~F.col(name).isin(*values)
        for name, rule in self.rules.items():
            predicates[name, "rule"] = ~rule
        return predicates


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
