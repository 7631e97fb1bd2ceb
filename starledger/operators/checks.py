"""Data quality checks. Each check returns its violations and passes if there are none."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.nulls import sum_or_zero
from starledger.operators.frames import aggregate_into_rows, union_all
from starledger.operators.joins import enrich

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnCheck(ABC):
    """Base class for checks on a single column of a model."""

    model: str
    column: str
    test: ClassVar[str]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or values that fail the check."""

    @abstractmethod
    def failures_per_value(self, tables: Tables) -> Column:
        """Return an expression for the violation count of each ``value_counts`` row."""

    def value_counts(self, tables: Tables) -> DataFrame:
        """Count rows per distinct value, including null, as ``n_records``."""
        return (
            tables[self.model].groupBy(self.column).agg(F.count("*").alias("n_records"))
        )


@dataclass(frozen=True)
class ValueCheck(ColumnCheck):
    """A check that reports violations as distinct values with their row counts."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate matching the failing rows of ``value_counts``."""

    def violations(self, tables: Tables) -> DataFrame:
        return self.value_counts(tables).filter(self.fails())

    def failures_per_value(self, tables: Tables) -> Column:
        return F.when(self.fails(), 1)


@dataclass(frozen=True)
class RowCheck(ColumnCheck):
    """A check that reports violations as rows of the model."""

    @abstractmethod
    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        """Add a boolean column that is true for failing rows."""

    def violations(self, tables: Tables) -> DataFrame:
        return (
            self.flag(tables[self.model], tables, "_fails")
            .filter("_fails")
            .drop("_fails")
        )


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Checks that non-null values are unique."""

    test: ClassVar[str] = "unique"

    def fails(self) -> Column:
        return F.col(self.column).isNotNull() & (F.col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Checks that every non-null value exactly matches one of ``values``."""

    values: tuple
    test: ClassVar[str] = "accepted_values"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Checks that the column contains no nulls."""

    test: ClassVar[str] = "not_null"

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.col(self.column).isNull())

    def failures_per_value(self, tables: Tables) -> Column:
        return F.when(F.col(self.column).isNull(), F.col("n_records"))


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Checks referential integrity: every non-null value must exist in the parent column."""

    parent: str
    parent_column: str
    test: ClassVar[str] = "relationships"

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        parent_keys_df = self._parent_keys(tables).withColumn(flag_col, F.lit(False))
        joined_df = enrich(df, parent_keys_df, self.column, [flag_col], "left")
        return joined_df.withColumn(
            flag_col, F.coalesce(flag_col, F.col(self.column).isNotNull())
        )

    def failures_per_value(self, tables: Tables) -> Column:
        foreign_key = F.col(self.column)
        has_parent = foreign_key.isin(self._parent_keys(tables).distinct())
        return F.when(foreign_key.isNull() | has_parent, 0).otherwise(
            F.col("n_records")
        )

    def _parent_keys(self, tables: Tables) -> DataFrame:
        return tables[self.parent].select(F.col(self.parent_column).alias(self.column))


@dataclass(frozen=True)
class CustomCheck:
    """A check defined by an arbitrary query over the models; each returned row is a violation.

    If counting violations is cheaper than listing them, provide ``counts``, a query whose
    ``n_records`` column sums to the violation count.
    """

    model: str
    column: str
    test: str
    violations: Callable[[Tables], DataFrame]
    counts: Callable[[Tables], DataFrame] | None = None


Check = ColumnCheck | CustomCheck


def run_checks(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Run all checks in one query: ``model``, ``column_name``, ``test``, ``failures``, ``passed``.

    Each model is scanned once per column with a uniqueness check, once for all other columns
    combined, and once per custom check. Values are aggregated before any join. Failures are
    reported as result rows, so a failing check never blocks the others.
    """
    checks, checks_by_scan, results = list(checks), defaultdict(list), []
    unique_cols = {
        (check.model, check.column) for check in checks if isinstance(check, Unique)
    }
    for check in checks:
        if isinstance(check, ColumnCheck):
            scan_key = (
                check.column if (check.model, check.column) in unique_cols else None
            )
            checks_by_scan[check.model, scan_key].append(check)
        elif check.counts:
            results.append(
                _aggregate_failures(check.counts(tables), [check], [F.col("n_records")])
            )
        else:
            results.append(
                _aggregate_failures(check.violations(tables), [check], [F.lit(1)])
            )
    results += [_run_in_single_scan(tables, group) for group in checks_by_scan.values()]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def find_failing_values(tables: Tables, checks: Iterable[ValueCheck]) -> DataFrame:
    """Return value check violations as ``model``, ``column_name``, ``value``, ``n_records``."""
    return union_all(
        check.violations(tables).select(*_violation_columns(check), "n_records")
        for check in checks
    )


def find_failing_rows(
    tables: Tables, model: str, checks: Iterable[RowCheck]
) -> DataFrame:
    """Return a model's failing rows, once per failed check, in a single scan.

    Adds ``model``, ``column_name`` and ``value`` columns describing each failure.
    """
    checks_by_flag = {
        f"_fails_{i}": check for i, check in enumerate(checks) if check.model == model
    }
    df = tables[model]
    for flag, check in checks_by_flag.items():
        df = check.flag(df, tables, flag)
    failures = [
        F.when(F.col(flag), F.struct(*_violation_columns(check)))
        for flag, check in checks_by_flag.items()
    ]
    return (
        df.filter(reduce(or_, map(F.col, checks_by_flag)))
        .select(*tables[model].columns, F.inline(F.array(*failures)))
        .filter(F.col("column_name").isNotNull())
    )


def _run_in_single_scan(tables: Tables, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Evaluate checks on one model from value counts computed with a grouping set per column."""
    columns = list(dict.fromkeys(check.column for check in checks))
    grouping_col = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    value_counts_df = (
        tables[checks[0].model]
        .groupingSets([[name] for name in columns], *columns)
        .agg(F.count("*").alias("n_records"), grouping_col.alias("_counted"))
    )
    failure_exprs = [
        F.when(F.col("_counted") == check.column, check.failures_per_value(tables))
        for check in checks
    ]
    return _aggregate_failures(value_counts_df, checks, failure_exprs)


def _violation_columns(check: ColumnCheck) -> list[Column]:
    return [
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.col(check.column).cast("string").alias("value"),
    ]


def _aggregate_failures(
    df: DataFrame, checks: Sequence[Check], failure_exprs: Sequence[Column]
) -> DataFrame:
    counts_df = df.select(
        *(expr.alias(f"check_{i}") for i, expr in enumerate(failure_exprs))
    )
    row_specs = [
        {
            "model": F.lit(check.model),
            "column_name": F.lit(check.column),
            "test": F.lit(check.test),
            "failures": sum_or_zero(count_col),
        }
        for check, count_col in zip(checks, counts_df.columns)
    ]
    return aggregate_into_rows(counts_df, row_specs)
