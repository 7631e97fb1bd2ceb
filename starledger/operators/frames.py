"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.functions.nulls import sum_or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows and a DDL schema.

    Using Arrow gives the optimizer the exact size and avoids starting Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def aggregate_into_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named aggregates per spec in a single scan, even if the input is empty."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, e.g. to combine existing totals with their deltas."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(sum_or_zero(name).alias(name) for name in measures))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with nulls ranked lowest.

    The remaining columns break ties, so the result is deterministic. Uses an aggregate instead of
    a window so that partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
