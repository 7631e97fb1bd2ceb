"""Skew-aware window functions: running aggregates, lag and lead per key.

A plain window sorts all rows of a key in one task. Here the rows of a hot key are range-partitioned
into consecutive blocks instead. The window runs within each block, and a one-row summary carries
the state of preceding blocks into the next. Other keys use a plain window and skip this overhead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.operators.joins import join_on_keys
from starledger.operators.skew import (
    find_hot_keys,
    measured,
    get_nominal_partition_count,
)
from starledger.runtime.scratch import materialize

BLOCK, CARRY = "_block", "_carry"


@dataclass(frozen=True)
class SplitWindow:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Call the window's methods inside a function passed to ``apply``, where they share one shuffle.
    Null is treated as a regular key. Rows that tie in ``order`` must be interchangeable.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    descending: bool = False

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``transform`` on the regular keys and on the hot keys' blocks, and union the results."""
        hot_keys = find_hot_keys(df, self.keys)
        if not hot_keys:
            return transform(df)
        hot_result_df = transform(self._cut(df.filter(hot_keys.is_hot()))).drop(BLOCK)
        return transform(df.filter(~hot_keys.is_hot())).unionByName(hot_result_df)

    def reversed(self) -> "SplitWindow":
        """Return the same window with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rebuild any blocks created by a window with the same keys but a different order."""
        return self._cut(materialize(df)) if BLOCK in df.columns else df

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum per key, current row included. Values must be non-null."""
        return self._running(df, values, F.sum, add)

    def running_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running maximum per key, current row included."""
        return self._running(df, values, F.max, F.greatest)

    def lag(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's previous row, or null for the first row."""
        if BLOCK not in df.columns:
            return df.withColumn(name, F.lag(value).over(self._rows_of()))
        last_by = F.min_by if self.descending else F.max_by
        with_carry_df = self._carry_in(
            df,
            summaries=[last_by(value, F.struct(*self.order)).alias(name)],
            carries=[F.lag(name).over(self._blocks()).alias(name)],
        )
        block_window = self._rows_of(BLOCK)
        boundary_value = F.when(
            F.row_number().over(block_window) == 1, F.col(CARRY)[name]
        )
        previous_value = boundary_value.otherwise(F.lag(value).over(block_window))
        return with_carry_df.withColumn(name, previous_value).drop(CARRY)

    def lead(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's next row, or null for the last row."""
        return self.reversed().lag(df, name, value)

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(value).over(frame) for name, value in values.items()
            }

        if BLOCK not in df.columns:
            return df.withColumns(build_running_columns(self._rows_of()))
        preceding_blocks = self._blocks().rowsBetween(Window.unboundedPreceding, -1)
        with_carry_df = self._carry_in(
            df,
            summaries=[aggregate(value).alias(name) for name, value in values.items()],
            carries=[
                aggregate(F.col(name)).over(preceding_blocks).alias(name)
                for name in values
            ],
        )
        carry = F.col(CARRY)
        combined = {
            name: F.when(carry.isNull(), F.col(name)).otherwise(
                combine(carry[name], F.col(name))
            )
            for name in values
        }
        return (
            with_carry_df.withColumns(build_running_columns(self._rows_of(BLOCK)))
            .withColumns(combined)
            .drop(CARRY)
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        """Range-partition by the keys and sort order into numbered blocks of similar size."""
        num_partitions = get_nominal_partition_count(df.sparkSession)
        # The input partition ID is the last sort key, so a run of identical rows can be split too.
        tagged_df = df.withColumn(BLOCK, F.spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            num_partitions, *self.keys, *self.order, BLOCK
        )
        # Range boundaries differ between evaluations, so materialize to keep block IDs stable.
        blocks_df = materialize(
            partitioned_df.withColumn(BLOCK, F.spark_partition_id())
        )
        # Without a fixed count, blocks that compress well would be coalesced into one task again.
        return blocks_df.repartition(num_partitions, *self.keys, BLOCK)

    def _carry_in(
        self, df: DataFrame, summaries: Sequence[Column], carries: Sequence[Column]
    ) -> DataFrame:
        """Add the state of preceding blocks as the ``CARRY`` struct; null in a key's first block."""
        carry_df = (
            df.groupBy(*self.keys, BLOCK)
            .agg(*summaries)
            .withColumn(CARRY, F.struct(*carries))
            .withColumn("_place", F.row_number().over(self._blocks()))
            .filter(F.col("_place") > 1)
            .select(*self.keys, BLOCK, CARRY)
        )
        # Each range boundary splits at most one key, so there are fewer carry rows than partitions.
        broadcast_df = F.broadcast(materialize(carry_df))
        return join_on_keys(
            df, broadcast_df, [*self.keys, BLOCK], "left", null_safe=True
        )

    def _rows_of(self, *block_columns: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *block_columns).orderBy(
            *map(self._directed, self.order)
        )

    def _blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._directed(F.col(BLOCK)))

    def _directed(self, column: Column) -> Column:
        return column.desc() if self.descending else column.asc()


def compute_lower_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` per key, ignoring nulls and using the lower of two middle values.

    The median is derived from counts per distinct value, so the input rows are never sorted.
    """
    value_window = SplitWindow(keys, [F.col(column)])
    count = F.col("count")

    def select_median(counts_df: DataFrame) -> DataFrame:
        counts_df = value_window.running_sum(counts_df, up_to=count)
        counts_df = value_window.reversed().running_sum(counts_df, from_here=count)
        upper_half_df = counts_df.filter(F.col("up_to") >= F.col("from_here") - count)
        return upper_half_df.groupBy(*keys).agg(F.min(column).alias("median"))

    value_counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    return value_window.apply(measured(value_counts), select_median)
