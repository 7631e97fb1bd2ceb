"""Crash-safe upserts into a plain, partitioned Parquet table.

A merge rewrites partitions that contain replaced rows and appends files to the others. Output is
staged next to the table, committed to a journal, and only then published with Spark's partition
overwrite. Publishing is idempotent, so the next table access completes an interrupted publish.
For large loads, only a small sample of each partition goes through the overwrite. The remaining
files are moved into place to avoid writing them twice.

Between loads, any Parquet reader sees exactly the current rows. Only one process at a time may use
this class on a table, and DataFrames read before a load must be read again after it.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import all_present, null_as_false
from starledger.operators.frames import create_literal_df
from starledger.operators.joins import skew_aware_join
from starledger.operators.sieve import apply_bloom_filter, exclude_bloom_matches
from starledger.operators.skew import (
    exceeds_one_partition,
    is_broadcastable,
    small_tasks,
)
from starledger.runtime import files
from starledger.runtime.scratch import materialize, scratch_scope
from starledger.sources.journal import Journal, Label, StagedLoad
from starledger.sources.tables import TABLE_FILE_PREFIXES

IDS_PER_RANGE, ID_RANGES = 2**16, 1024

# Large loads stage each partition in two subfolders: a sample (LEAD) of about one in every
# ROWS_PER_LEADING_KEY rows, and the remainder (BULK).
SHARE, LEAD, BULK = "staged_share", 0, 1
ROWS_PER_LEADING_KEY = 256

# Delta encodings require Parquet v2 data pages. Larger pages compress better.
DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": str(2**17),
}


class Partitioning(NamedTuple):
    """An integer partition column derived from a source column. Nulls map to partition 0."""

    name: str
    source: str
    derive: Callable[[Column], Column]

    @property
    def value(self) -> Column:
        """The expression that computes a row's partition value."""
        return F.coalesce(self.derive(F.col(self.source)).cast("int"), F.lit(0))


def partition_by_id_range(column: str) -> Partitioning:
    """Partition by ID range modulo ``ID_RANGES``, so small updates affect few partitions."""
    return Partitioning(
        "id_range", column, lambda n: F.pmod(F.floor(n / IDS_PER_RANGE), ID_RANGES)
    )


class ParquetTable:
    """A Parquet table with a declared schema, upserted on ``keys``. Without keys, merges append.

    Writes accept an optional label and skip already committed labels, making retries idempotent.
    If ``name`` is set, the table is kept registered in the session catalog. Full overwrites sort
    each file by ``order`` to improve compression. ``varied`` lists high-cardinality columns, which
    use Parquet's delta encodings instead of dictionary encoding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
        *,
        match_nulls: bool = False,
        name: str | None = None,
        order: Sequence[str] = (),
        varied: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.name = name
        self.partitioning = partitioning
        self.match_nulls = match_nulls
        self.order = list(order)
        self.journal = Journal(spark, self.path)
        self._empty = create_literal_df(spark, [], schema)
        self._partition = F.col(partitioning.name)
        self._own_staging = ExitStack()
        no_dictionary = {
            f"parquet.enable.dictionary#{column}": "false" for column in varied
        }
        self._encodings = DELTA_ENCODING_OPTIONS | no_dictionary if varied else {}

    def exists(self) -> bool:
        """Return whether any load has been committed, completing any pending publish first."""
        if load := self.journal.unfinished():
            self._publish(load)
        return self.journal.has_begun()

    def has_taken(self, label: Label | None) -> bool:
        """Return whether ``label`` is committed; raise if it was committed with different data."""
        return self.exists() and label is not None and self.journal.is_done(label)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``where``, which may use the partition column."""
        df = self._stored()
        return (df if where is None else df.filter(where)).select(self._empty.columns)

    def read_matching(
        self,
        lookup_df: DataFrame,
        on: Sequence[str] | None = None,
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Semi-join the table to ``lookup_df`` using ``on``, which defaults to the table's keys."""
        if not self.exists():
            return self._empty
        keys_df = materialize(lookup_df.select(list(on or self.keys)).distinct())
        return self._matching(self._stored(), keys_df, null_safe).select(
            self._empty.columns
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        return self.read(self._partition.isin(self._partitions_of(df)))

    def read_latest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per partition, in descending order of partition value."""
        for value in reversed(self._partitions_in(self.path)) if self.exists() else ():
            yield self.spark.read.schema(self._empty.schema).parquet(
                self._folder(self.path, value)
            )

    def replace(
        self, df: DataFrame, label: Label | None = None, *, gathered: bool = False
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        if not self.has_taken(label):
            self.commit(self.stage_replacement(df, label, gathered=gathered))

    def merge(
        self,
        df: DataFrame,
        label: Label | None = None,
        *,
        deletes: DataFrame | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys and inserting the rest.

        Duplicates in ``df`` are preserved, and null keys match only if ``match_nulls`` is set.
        Existing rows that have a key in ``deletes`` or match ``delete_where`` are deleted.
        """
        if not self.has_taken(label):
            self.commit(
                self.stage_merge(df, label, deletes=deletes, delete_where=delete_where)
            )

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions of ``affected_df``. Rows must stay within them."""
        partitions = self._partitions_of(affected_df)
        transformed_df = self._as_stored(
            transform(self.read(self._partition.isin(partitions)))
        )
        self.commit(self._stage(transformed_df, None, partitions))

    def stage_replacement(
        self, df: DataFrame, label: Label | None = None, *, gathered: bool = False
    ) -> StagedLoad:
        """Stage files for ``replace``. An initial load writes in place, as no data is at risk."""
        output_df = self._as_stored(df)
        if not gathered:
            # Rebalancing splits skewed partitions across tasks and coalesces small ones.
            output_df = output_df.hint("rebalance", self.partitioning.name)
        if self.exists():
            return self._stage(output_df, label, None)
        prefixes = (*TABLE_FILE_PREFIXES, f"{self.partitioning.name}=")
        if not all(
            name.startswith(prefixes)
            for name in files.list_folder(self.spark, self.path)
        ):
            raise ValueError(
                f"Loading {self.path} would destroy files that are not part of it"
            )
        if files.reads_from(df, self.path):
            raise ValueError(
                f"Loading {self.path} would destroy the data that it is computed from"
            )
        output_df = output_df.sortWithinPartitions(self._partition, *self.order)
        with small_tasks(self.spark):
            self._writer(output_df).mode("overwrite").save(self.path)
        return StagedLoad(label or Label.new(), "in-place", [])

    def stage_merge(
        self,
        df: DataFrame,
        label: Label | None = None,
        *,
        deletes: DataFrame | None = None,
        delete_where: Column | None = None,
    ) -> StagedLoad:
        """Stage files for ``merge``, shuffling only the batch and its candidate matches."""
        if not self.exists():
            return self.stage_replacement(df, label)
        with scratch_scope():
            source = materialize(
                self._as_stored(df).hint("rebalance", self.partitioning.name)
            )
            if not self.keys:
                return self._stage(source, label, [])
            keys = source.filter(all_present(*self.keys) | self.match_nulls).select(
                self.keys
            )
            if deletes is not None:
                keys = keys.union(materialize(deletes.select(self.keys)))
            target, keys = self._stored(), keys.distinct()
            is_deleted = F.lit(False) if delete_where is None else delete_where
            obsolete = self._matching(target, keys, null_safe=True).union(
                target.filter(is_deleted)
            )
            affected = [
                value
                for (value,) in obsolete.select(self._partition).distinct().collect()
            ]
            retained = target.filter(
                self._partition.isin(affected) & ~null_as_false(is_deleted)
            )
            return self._stage(
                _exclude_keys(retained, keys).union(source), label, affected
            )

    def prepare_merge(self, df: DataFrame, label: Label) -> StagedLoad:
        """Stage a merge, or reuse the files that an interrupted run finished staging.

        Staged files are reused only if both the table's files and ``df`` are unchanged.
        """
        inputs = [Label.of("rows", df).name, *sorted(self._stored().inputFiles())]
        fingerprint = hashlib.sha256("\n".join(inputs).encode()).hexdigest()
        if (load := self.journal.prepared(label, fingerprint)) is None:
            load = self.stage_merge(df, label)
            self.journal.note_prepared(load, fingerprint)
        return load

    def commit(self, load: StagedLoad) -> None:
        """Commit and publish a staged load, then clean up this instance's staging folders."""
        self.journal.begin(load)
        self._publish(load)
        self._own_staging.close()

    def register(self) -> None:
        """Recreate the catalog entry if the table has a name. Data files are not modified."""
        if self.name is None:
            return
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} is a managed table or a view, and is not replaced"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        catalog.createTable(self.name, self.path, "parquet")
        catalog.recoverPartitions(self.name)

    def _stage(
        self, df: DataFrame, label: Label | None, replaces: list | None
    ) -> StagedLoad:
        load = StagedLoad(label or Label.new(), f"staged-{uuid.uuid4().hex}", replaces)
        staging = files.join(self.journal.root, load.staging)
        self._own_staging.callback(files.create_folder(self.spark, staging))
        partition_cols = [self.partitioning.name]
        if replaces != [] and exceeds_one_partition(self._scan(self.path)):
            is_sampled = F.monotonically_increasing_id() % ROWS_PER_LEADING_KEY == 0
            df = df.withColumn(SHARE, F.when(is_sampled, LEAD).otherwise(BULK))
            partition_cols.append(SHARE)
        if replaces is None:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        with small_tasks(self.spark):
            self._writer(df).partitionBy(*partition_cols).mode("append").save(staging)
        return load

    def _publish(self, load: StagedLoad) -> None:
        staging = files.join(self.journal.root, load.staging)
        if load.replaces != [] and not files.exists(self.spark, staging):
            raise FileNotFoundError(
                f"{staging} is needed to finish a load of {self.path}"
            )
        staged = set(self._partitions_in(staging))
        rewritten = (
            staged if load.replaces is None else staged.intersection(load.replaces)
        )
        paths = {
            value: self._shares_in(self._folder(staging, value))
            for value in sorted(staged)
        }
        overwrite_paths = [paths[value].pop(0) for value in sorted(rewritten)]
        if not self.journal.is_overwritten(load) and (
            overwrite_paths or load.replaces is None
        ):
            self._overwrite(
                overwrite_paths, "static" if load.replaces is None else "dynamic"
            )
            # Repeating the overwrite on a retry would delete the files moved in below.
            self.journal.note_overwritten(load)
        for value, folders in paths.items():
            for folder in folders:
                files.move_contents(self.spark, folder, self._folder(self.path, value))
        # Dynamic overwrite skips partitions that become empty, and readers need at least one file
        # in the table to infer its schema.
        emptied = (
            set(load.replaces or ()) - staged if self._partitions_in(self.path) else {0}
        )
        for value in emptied:
            self._empty.write.mode("overwrite").parquet(self._folder(self.path, value))
        self.register()
        self.journal.finish(load)

    def _shares_in(self, folder: str) -> list[str]:
        """List the data folders of a staged partition, with the ``LEAD`` sample first."""
        names = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.startswith(SHARE)
        ]
        return [files.join(folder, name) for name in names] or [folder]

    def _overwrite(self, folders: Sequence[str], mode: str) -> None:
        reader = self.spark.read.schema(self._empty.schema)
        df = self._as_stored(reader.parquet(*folders) if folders else self._empty)
        if any(folder.endswith(f"{SHARE}={LEAD}") for folder in folders):
            df = df.hint("rebalance", self.partitioning.name)
        writer = self._writer(df).option("partitionOverwriteMode", mode)
        writer.mode("overwrite").save(self.path)

    def _matching(
        self, df: DataFrame, keys_df: DataFrame, null_safe: bool
    ) -> DataFrame:
        if self.partitioning.source in keys_df.columns:
            df = df.filter(self._partition.isin(self._partitions_of(keys_df)))
        candidates = (
            df
            if is_broadcastable(keys_df)
            else apply_bloom_filter(df, keys_df, keys_df.columns)
        )
        return skew_aware_join(
            candidates, keys_df, keys_df.columns, "left_semi", null_safe=null_safe
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet").partitionBy(self.partitioning.name)
        writer = writer.options(**self._encodings)
        return writer.options(
            partitionOverwriteMode="static", compression=files.COMPRESSION
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in self._empty.schema)
        )
        return typed_df.withColumn(self.partitioning.name, self.partitioning.value)

    def _stored(self) -> DataFrame:
        return self._scan(self.path) if self.exists() else self._as_stored(self._empty)

    def _scan(self, root: str) -> DataFrame:
        return self.spark.read.schema(self._as_stored(self._empty).schema).parquet(root)

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return [
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        ]

    def _partitions_in(self, root: str) -> list[int]:
        names = (name.partition("=") for name in files.list_folder(self.spark, root))
        return sorted(
            int(value) for column, _, value in names if column == self.partitioning.name
        )

    def _folder(self, root: str, value: int) -> str:
        return files.join(root, f"{self.partitioning.name}={value}")


def _exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` to ``keys_df``. For large key sets, a Bloom filter reduces the shuffle."""

    def anti_join(left_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            left_df, keys_df, keys_df.columns, "left_anti", null_safe=True
        )

    if is_broadcastable(keys_df):
        return anti_join(df)
    return exclude_bloom_matches(df, keys_df, keys_df.columns).union(
        anti_join(apply_bloom_filter(df, keys_df, keys_df.columns))
    )
