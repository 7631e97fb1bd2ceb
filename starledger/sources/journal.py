"""Track a table's completed and in-progress loads for idempotent retries and crash recovery."""

import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.runtime import files

DONE = "done-"
PREPARED = "prepared-"
OVERWRITTEN = "overwritten-"
GENERATION = "_generation"


class BatchConflictError(ValueError):
    """Raised when the name of an already loaded batch is reused with different data."""


class Label(NamedTuple):
    """A load's idempotency key: a name, plus a fingerprint if the data could differ on retry."""

    name: str
    fingerprint: str = ""

    @classmethod
    def of(cls, prefix: str, df: DataFrame) -> "Label":
        """Create a content-based label, so only identical input counts as a duplicate load."""
        return cls("-".join(cls.checked(prefix, df)))

    @classmethod
    def checked(cls, name: str, df: DataFrame) -> "Label":
        """Create a fingerprinted label for a load whose data must be the same on every retry."""
        return cls(name, df.agg(fingerprint(df)).first()[0])

    @classmethod
    def new(cls) -> "Label":
        """Create a unique label, so the load is never treated as a duplicate."""
        return cls(uuid.uuid4().hex)


class StagedLoad(NamedTuple):
    """Fully written files in a ``staging`` folder, and the partitions they overwrite.

    Files for other partitions are appended. If ``replaces`` is None, the whole table is replaced.
    """

    label: Label
    staging: str
    replaces: list[int] | None


def fingerprint(df: DataFrame) -> Column:
    """Build an order-independent checksum from the row count and the sum of row hashes."""
    hash_inputs = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    return F.concat_ws(
        "_", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))
    )


class Journal:
    """A commit log next to a table, with one subfolder per load. Lookups never list past loads."""

    def __init__(self, spark: SparkSession, table_path: str):
        parent, _, table_name = table_path.rstrip("/").rpartition("/")
        self.spark = spark
        self.root = files.join(parent or ".", f"_{table_name}_loads")

    def folder(self, label: Label, *parts: str) -> str:
        """Return a load's journal folder, or a path inside it."""
        if not re.fullmatch(r"\w[\w.-]*", label.name):
            raise ValueError(f"The label {label.name!r} cannot be a folder name")
        return files.join(self.root, label.name, *parts)

    def is_done(self, label: Label) -> bool:
        """Return whether a load has completed; raise if it completed with different data."""
        markers = [
            n
            for n in files.list_folder(self.spark, self.folder(label))
            if n.startswith(DONE)
        ]
        if markers and DONE + label.fingerprint not in markers:
            raise BatchConflictError(f"{label.name} has changed since it was loaded")
        return bool(markers)

    def generation(self) -> str:
        """Return the generation id. ``start_generation`` invalidates labels that include it."""
        path = files.join(self.root, GENERATION)
        return (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )

    def start_generation(self) -> None:
        """Write a new generation id. Call this when the whole table is overwritten."""
        files.write_text(
            self.spark, files.join(self.root, GENERATION), uuid.uuid4().hex
        )

    def has_begun(self) -> bool:
        """Return whether any load has ever been committed."""
        return files.exists(self.spark, self._latest)

    def note_prepared(self, load: StagedLoad, input_key: str) -> None:
        """Record that a load is fully staged; ``input_key`` identifies all of its inputs."""
        files.write_text(
            self.spark, self.folder(load.label, PREPARED + input_key), json.dumps(load)
        )

    def prepared(self, label: Label, input_key: str) -> StagedLoad | None:
        """Return the load staged with the same ``input_key``, if its files still exist."""
        load = self._read_load(self.folder(label, PREPARED + input_key))
        if load is None or load.label != label:
            return None
        return (
            load
            if files.exists(self.spark, files.join(self.root, load.staging))
            else None
        )

    def begin(self, load: StagedLoad) -> None:
        """Commit a load, guaranteeing that this run or a later one will publish it."""
        files.write_text(self.spark, self._latest, json.dumps(load))

    def note_overwritten(self, load: StagedLoad) -> None:
        """Record that a load's overwrite step has completed and only file appends remain."""
        files.create_marker(
            self.spark, self.folder(load.label, OVERWRITTEN + load.staging)
        )

    def is_overwritten(self, load: StagedLoad) -> bool:
        """Return whether a load's overwrite step has completed."""
        return files.exists(
            self.spark, self.folder(load.label, OVERWRITTEN + load.staging)
        )

    def finish(self, load: StagedLoad) -> None:
        """Record that a load has been published."""
        files.create_marker(
            self.spark, self.folder(load.label, DONE + load.label.fingerprint)
        )
        files.write_text(self.spark, self._latest, "")

    def unfinished(self) -> StagedLoad | None:
        """Return the load that was committed but not fully published, if any."""
        return self._read_load(self._latest)

    def _read_load(self, path: str) -> StagedLoad | None:
        if not files.exists(self.spark, path):
            return None
        try:
            label, *other_fields = json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            # The record was cleared, or its write was interrupted before anything was published.
            return None
        return StagedLoad(Label(*label), *other_fields)

    @property
    def _latest(self) -> str:
        return files.join(self.root, "_publishing.json")
