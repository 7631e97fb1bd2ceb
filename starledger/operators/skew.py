"""Size checks and hot-key detection, which affect data distribution but never query results."""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.runtime.scratch import materialize

PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Size limits apply to compressed bytes. Decoded rows may be this many times larger.
MAX_EXPANSION = 8
VALUE_BYTES, MIN_ROW_BYTES = 16, 64

# A key is hot when its rows exceed one nominal partition (slice), an equal share of the table.
# The nominal partition count is the shuffle partition count, clamped to these limits.
MIN_SLICES, MAX_SLICES = 16, 8192

# Keys are counted in hash buckets. With this many per partition, few keys collide with a hot key.
BUCKETS_PER_PARTITION = 64

# The physical operators that shuffle all of their input rows.
SHUFFLE_OPERATOR_PATTERN = r"\b(SortMergeJoin|ShuffledHashJoin|Window) "


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate; for a table, that is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a DataFrame is within Spark's broadcast threshold, by size and row count."""
    limit = _get_setting_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return _is_within_size_limit(df, limit)


def fits_one_partition(df: DataFrame) -> bool:
    """Check whether a whole DataFrame fits in one partition, in which case it has no hot keys."""
    return _is_within_size_limit(
        df, _get_setting_bytes(df.sparkSession, PARTITION_BYTES_SETTING)
    )


def exceeds_one_partition(df: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size exceeds one partition, without opening files."""
    return estimate_size_bytes(df) > _get_setting_bytes(
        df.sparkSession, PARTITION_BYTES_SETTING
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the DataFrame is within the broadcast threshold."""
    return F.broadcast(df) if is_broadcastable(df) else df


def measured(df: DataFrame) -> DataFrame:
    """Materialize a potentially large derived DataFrame to get its size and avoid recomputation."""
    return df if is_broadcastable(df) or _is_plain_scan(df) else materialize(df)


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that needs a full shuffle, so a second pass does not repeat it."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return materialize(df) if re.search(SHUFFLE_OPERATOR_PATTERN, plan) else df


@contextmanager
def small_tasks(spark: SparkSession, limit: int = 32 * 1024**2) -> Iterator[None]:
    """Cap file splits and coalesced partitions at ``limit`` bytes for jobs run in this context.

    Spark sizes tasks by compressed bytes. A task that sorts its rows, or groups them by nearly
    unique keys, needs over ten times that much memory.
    """
    with ExitStack() as stack:
        for name in (SPLIT_BYTES_SETTING, PARTITION_BYTES_SETTING):
            if _get_setting_bytes(spark, name) > limit:
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, str(limit))
        yield


def get_nominal_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped between ``MIN_SLICES`` and ``MAX_SLICES``."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(num_partitions, MIN_SLICES), MAX_SLICES)


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain hot keys, and the number of nominal partitions each needs."""

    bucket: Column
    slices_by_bucket: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices_by_bucket)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows whose key hashes to a hot bucket."""
        return self.bucket.isin(list(self.slices_by_bucket))

    def slices(self, scaled_by: int) -> Column:
        """Return a hot key's nominal partition count times ``scaled_by``, or 1 for other keys."""
        map_args = (
            F.lit(value) for pair in self.slices_by_bucket.items() for value in pair
        )
        return F.when(
            self.is_hot(), F.create_map(*map_args)[self.bucket] * scaled_by
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with too many rows for one task, including null, in one pass over the key columns.

    Counting by hash bucket keeps the shuffle small regardless of key cardinality, and never misses
    a hot key. Fewer than ``MAX_SLICES`` buckets can be hot, which bounds what the driver collects.
    """
    num_partitions = get_nominal_partition_count(df.sparkSession)
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(num_partitions * BUCKETS_PER_PARTITION)
    ).cast("int")
    if fits_one_partition(df):
        return HotKeys(bucket, {})
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    row_fraction = F.col("count") / bucket_counts.agg(F.sum("count")).scalar()
    required_partitions = bucket_counts.select(
        "bucket", F.ceil(row_fraction * num_partitions).alias("slices")
    )
    return HotKeys(
        bucket, dict(required_partitions.filter(F.col("slices") > 1).collect())
    )


def _get_setting_bytes(spark: SparkSession, name: str) -> int:
    value = spark.conf.get(name)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return -1 if value.startswith("-") else java_utils.byteStringAsBytes(value)


def _is_within_size_limit(df: DataFrame, limit: int) -> bool:
    """Check row count as well as bytes, since millions of duplicates compress to almost nothing."""
    if estimate_size_bytes(df) > limit:
        return False
    row_bytes = max(len(df.columns) * VALUE_BYTES, MIN_ROW_BYTES)
    return _count_input_rows(df) * row_bytes <= MAX_EXPANSION * limit


def _count_input_rows(df: DataFrame) -> int:
    """Count a DataFrame's input rows, using Parquet footers where available."""
    uris = frozenset(df.inputFiles())
    if not all(uri.endswith(".parquet") for uri in uris):
        return df.count()
    return _count_parquet_rows(df.sparkSession, uris) if uris else 0


@lru_cache(maxsize=256)
def _count_parquet_rows(spark: SparkSession, uris: frozenset[str]) -> int:
    """Count rows in Parquet files. Spark part files are read by directory for faster listing."""
    paths = {re.sub(r"/part-[^/]*$", "", unquote(uri)) for uri in uris}
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", "true")
    return reader.parquet(*paths).count()


def _is_plain_scan(df: DataFrame) -> bool:
    """Check whether a DataFrame is an unfiltered table scan, whose size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.nodeName() == "LogicalRelation"
