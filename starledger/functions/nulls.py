"""Comparisons, sort keys and aggregates with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def all_present(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def nulls_last(column: str) -> list[Column]:
    """Return ascending, nulls-last sort keys that also work as struct fields."""
    return [F.col(column).isNull(), F.col(column)]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def concat_matched_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the order given."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
