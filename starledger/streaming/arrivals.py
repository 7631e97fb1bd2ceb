"""Read incoming files as a stream and write each micro-batch to a sink exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.skew import small_tasks
from starledger.runtime import files
from starledger.runtime.scratch import scratch_scope
from starledger.sources.journal import Label
from starledger.sources.schemas import SCHEMAS
from starledger.sources.tables import FULL_REFRESH_MARKER, replace_table

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 1024**3

# Keep tasks small, because sinks group and sort by high-cardinality keys.
TASK_BYTES = 16 * 1024**2

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

Sink = Callable[[DataFrame, Label], None]


def read_source_stream(spark: SparkSession, source_dir: str, *tables: str) -> DataFrame:
    """Stream existing and new files from raw tables, using the schema of the last table listed.

    Columns missing from the other tables are read as null. Sources must be append-only:
    full-refresh extracts and landing tables are rejected, as each refresh would be reingested.
    """
    folders = [name for table in tables for name in (table, f"{table}.parquet")]
    for folder in folders:
        if files.exists(spark, files.join(source_dir, folder, FULL_REFRESH_MARKER)):
            raise ValueError(
                f"{folder} is replaced in full; a stream needs an append-only folder"
            )
    locations = ",".join(folders)
    return (
        spark.readStream.schema(SCHEMAS[tables[-1]])
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(files.join(source_dir, f"{{{locations}}}"))
    )


def start(
    stream_df: DataFrame, sink: Sink, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes labeled micro-batches to ``sink``, checkpointing under ``root``.

    The query stops once caught up, unless ``every`` sets a trigger interval such as "1 minute". On
    restart, Spark replays the unfinished batch with the same label, and tables skip labels they
    have committed. The checkpoint and the tables must therefore be kept or deleted together.
    Labels include the basename of ``root``, which must be unique among streams sharing a table.
    """
    stream_name = root.rstrip("/").rpartition("/")[2]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink(batch_df, Label(f"{stream_name}-{batch_id}"))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    # A query captures the session config at startup, and the backlog can be arbitrarily large.
    with small_tasks(stream_df.sparkSession, TASK_BYTES):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", files.join(root, "checkpoint"))
            .trigger(**trigger)
            .start()
        )


def run_available_now(stream_df: DataFrame, sink: Sink, root: str) -> None:
    """Process all data that has arrived since the last run, then return."""
    start(stream_df, sink, root).awaitTermination()


def write_rejected_rows(rejected_df: DataFrame, root: str, label: Label) -> None:
    """Quarantine a batch's invalid rows under ``<root>/rejected``; a retry overwrites them."""
    replace_table(rejected_df, files.join(root, "rejected", f"batch={label.name}"))
