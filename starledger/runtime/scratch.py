"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss. Each scratch folder has a unique name and is deleted on application exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starledger.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is accessible to all executors."""
    folder = files.join(_get_shared_folder(spark), f"starledger-{uuid.uuid4().hex}")
    delete_folder = files.create_folder(spark, folder, temporary=True)
    if (scope := _active_scope.get()) is not None:
        scope.callback(delete_folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Needed by long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they remain until garbage collection and accumulate on disk across steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder for a trial run if it is None."""
    return create_scratch_folder(spark) if out_dir is None else str(out_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate.
    """
    return _write_and_reload(
        df, files.join(create_scratch_folder(df.sparkSession), "rows")
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[..., Iterable[DataFrame]], *args: object
) -> list[DataFrame]:
    """Materialize the results of ``compute`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        results = enumerate(compute(*args))
        return [
            _write_and_reload(df, files.join(folder, f"rows-{index}"))
            for index, df in results
        ]


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=files.COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
