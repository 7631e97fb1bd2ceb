"""Build the warehouse from catalog tables and publish its marts for SQL access."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import sum_or_zero
from starledger.operators.frames import aggregate_into_rows, union_all
from starledger.plans.warehouse import Warehouse
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.catalog import load_tables, read_named_sources
from starledger.sources.raw import read_extract, read_source
from starledger.sources.tables import create_schema


def profile_columns(model: str, df: DataFrame) -> DataFrame:
    """Compute the row, null and exact distinct counts of every column, reading each once.

    Columns of the same type are unpivoted and counted together, so each shuffled row holds a single
    value instead of a field for every column.
    """

    def profile_column_group(column_names: list[str]) -> DataFrame:
        unpivoted_df = df.select(
            F.posexplode(F.array(*column_names)).alias("place", "value")
        )
        count = F.col("count")
        is_null = F.col("value").isNull()
        column_filters = {
            name: F.col("place") == index for index, name in enumerate(column_names)
        }
        column_stats = [
            {
                "model": F.lit(model),
                "column_name": F.lit(name),
                "row_count": sum_or_zero(F.when(matches_column, count)),
                "null_count": sum_or_zero(F.when(matches_column & is_null, count)),
                "distinct_count": F.count_if(matches_column & ~is_null),
            }
            for name, matches_column in column_filters.items()
        ]
        return aggregate_into_rows(
            unpivoted_df.groupBy("place", "value").count(), column_stats
        )

    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    return union_all(map(profile_column_group, columns_by_type.values()))


def publish_sql_warehouse(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    source_schema: str = "raw",
    mart_schema: str = "marts",
) -> DataFrame:
    """Build and register marts from raw catalog tables, merge into them, and profile them.

    The second build differs only in that the ``trades`` source is mapped to ``trades_delta``.
    """
    root = resolve_output_folder(spark, out_dir)
    raw_dir = files.join(root, "source")
    create_schema(spark, source_schema, raw_dir)
    incremental = {"trades_delta": read_source(spark, source_dir, "trades_delta")}
    load_tables(
        spark,
        read_extract(spark, source_dir) | incremental,
        raw_dir,
        f"{source_schema}.",
    )

    warehouse = Warehouse(spark, files.join(root, "warehouse"), mart_schema)
    warehouse.build(read_named_sources(spark, source_schema))
    warehouse.build(
        read_named_sources(spark, source_schema, {"trades": "trades_delta"})
    )
    return union_all(
        profile_columns(
            model, spark.table(f"{mart_schema}.{model}").select(mart.columns)
        )
        for model, mart in warehouse.marts().items()
    )
