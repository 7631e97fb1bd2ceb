"""Incremental loading of any stored table, using a high-water mark on a time column."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from starledger.operators.incremental import (
    get_high_water_mark,
    filter_after_high_water_mark,
)
from starledger.runtime.session import run_concurrently
from starledger.sources.journal import Label
from starledger.sources.parquet_table import ParquetTable


@dataclass(frozen=True)
class IncrementalLoader:
    """Applies ``transform`` to new source rows and merges the result into ``table``.

    Source and target both have ``time_column``, as epoch microseconds or as a timestamp. The table
    must be partitioned by periods of that column. If ``gathering_transform`` is set, full loads
    use it instead: it returns the same rows, already clustered by table partition.
    """

    table: ParquetTable
    time_column: str
    transform: Callable[[DataFrame], DataFrame]
    gathering_transform: Callable[[DataFrame], DataFrame] | None = None

    def mark(self) -> int | None:
        """Return the high-water mark in epoch microseconds from the latest partition with one."""
        marks = (
            get_high_water_mark(df, self.time_column)
            for df in self.table.read_latest_first()
        )
        return next((mark for mark in marks if mark is not None), None)

    def load(
        self,
        source: DataFrame,
        *,
        lookback: timedelta = timedelta(0),
        full_refresh: bool = False,
    ) -> None:
        """Merge the source rows that are later than the high-water mark minus ``lookback``.

        Rows are filtered before ``transform`` is applied. If the table does not exist or
        ``full_refresh`` is set, the whole source is loaded instead.

        Reloading the same source is idempotent. The high-water mark guarantees this unless it is
        missing or a lookback is used. In those cases a source fingerprint detects duplicate loads,
        which would otherwise insert rows with a null key twice.
        """
        if full_refresh or not self.table.exists():
            self._rebuild(source)
            return
        high_water_mark = self.mark()
        incremental_rows = filter_after_high_water_mark(
            source, self.time_column, high_water_mark, lookback
        )
        label = self._label(source) if lookback or high_water_mark is None else None
        self.table.merge(self.transform(incremental_rows), label)

    def _rebuild(self, source: DataFrame) -> None:
        self.table.journal.start_generation()
        df = (self.gathering_transform or self.transform)(source)
        stage = partial(
            self.table.stage_replacement, df, gathered=bool(self.gathering_transform)
        )
        tasks = stage, lambda: self._label(source)
        staged_load, label = run_concurrently(self.table.spark, call, tasks).values()
        self.table.commit(staged_load._replace(label=label))

    def _label(self, source: DataFrame) -> Label:
        return Label.of(f"source-{self.table.journal.generation()}", source)
