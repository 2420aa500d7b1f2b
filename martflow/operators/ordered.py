"""Running totals and lag/lead values over skewed groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.merge import semi_join_on_keys, join_on_keys
from martflow.session import checkpointed

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window over rows range-partitioned into slices of roughly equal size.

    A window partitioned by key sends all of a key's rows to one task. Here the window runs within
    each slice, and a key that spans several slices carries one summary row across each boundary.
    """

    sliced: DataFrame
    edge_keys: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> SlicedWindow:
        """Range-partition ``df`` by ``keys`` and ``order``, which together must be unique.

        The number of slices defaults to the session's shuffle settings.
        """
        partition_args = [slices] if slices else []
        # Range bounds are sampled, so checkpoint to keep slice assignments stable downstream.
        sliced = checkpointed(
            df.repartitionByRange(*partition_args, *keys, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        key = F.struct(*keys)
        slice_bounds = sliced.groupBy(_SLICE_COLUMN).agg(
            F.array(F.min(key), F.max(key)).alias("edges")
        )
        return cls(sliced, slice_bounds.select(F.inline("edges")), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> SlicedWindow:
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(
        self,
        *,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> SlicedWindow:
        """Add running ``totals``, and values from the ``previous`` or ``following`` row."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        prior_slices_window = cross_slice_window.rowsBetween(
            Window.unboundedPreceding, -1
        )

        slice_aggs, carry_cols, output_cols = [], [], {}
        for name, amount in (totals or {}).items():
            slice_aggs.append(F.sum(amount).alias(name))
            carry_cols.append(F.sum(name).over(prior_slices_window).alias(name))
            prior_total = F.coalesce(F.col("_handed")[name], F.lit(0))
            output_cols[name] = prior_total + F.coalesce(
                F.sum(amount).over(running_window), F.lit(0)
            )
        for values, agg_fn, offset_fn in (
            (previous, F.max_by, F.lag),
            (following, F.min_by, F.lead),
        ):
            for name, value in (values or {}).items():
                slice_aggs.append(agg_fn(value, F.struct(*self.order)).alias(name))
                carry_cols.append(offset_fn(name).over(cross_slice_window).alias(name))
                has_adjacent_row = offset_fn(F.lit(True)).over(slice_window)
                adjacent_value = F.when(
                    has_adjacent_row, offset_fn(value).over(slice_window)
                )
                output_cols[name] = adjacent_value.otherwise(F.col("_handed")[name])

        # Only a slice's first and last keys can span other slices, so each broadcast holds at
        # most two rows per slice.
        carryovers = (
            semi_join_on_keys(self.sliced, F.broadcast(self.edge_keys), self.keys)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(*self.keys, _SLICE_COLUMN, F.struct(*carry_cols).alias("_handed"))
        )
        joined = join_on_keys(
            self.sliced, F.broadcast(carryovers), [*self.keys, _SLICE_COLUMN], "left"
        )
        return replace(self, sliced=joined.withColumns(output_cols).drop("_handed"))
