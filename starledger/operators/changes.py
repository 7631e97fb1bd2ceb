"""Column-level change detection between two versions of a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.nulls import is_distinct_from


def changed_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Diff two structs into an array of (``column_name``, ``old_value``, ``new_value``) structs.

    Values are cast to strings.
    """
    changes = [
        F.when(
            is_distinct_from(old[field], new[field]),
            F.struct(
                F.lit(field).alias("column_name"),
                old[field].cast("string").alias("old_value"),
                new[field].cast("string").alias("new_value"),
            ),
        )
        for field in fields
    ]
    return F.array_compact(F.array(*changes))


def diff_extracts(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the added keys, removed keys and changed values between two full extracts.

    Rows sharing a key must be exact duplicates and are deduplicated. Null keys are ignored.
    """
    fields = [name for name in old_df.columns if name != key]

    def build_snapshot(df: DataFrame, struct_col: str) -> DataFrame:
        deduped_df = df.filter(F.col(key).isNotNull()).distinct()
        return deduped_df.select(
            F.col(key).alias("business_key"), F.struct(*fields).alias(struct_col)
        )

    before, after = F.col("before"), F.col("after")
    change_type = F.when(before.isNull(), "added").when(after.isNull(), "removed")
    changes = F.when(change_type.isNull(), changed_fields(before, after, fields))
    return (
        build_snapshot(old_df, "before")
        .join(build_snapshot(new_df, "after"), "business_key", "full")
        .filter(is_distinct_from(before, after))
        .withColumn("change", F.explode_outer(changes))
        .select(
            "business_key",
            "change.column_name",
            change_type.otherwise("changed").alias("change_type"),
            "change.old_value",
            "change.new_value",
        )
    )
