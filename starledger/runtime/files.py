"""File system utilities for any path Spark can read: local, HDFS or an object store.

Credentials come from the cluster's Hadoop configuration and never pass through this package.
"""

import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

# This codec compresses hashes and ids much better than Parquet's default.
COMPRESSION = "zstd"


def join(root: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *(part.strip("/") for part in parts)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the files in ``source`` to ``target``, creating the target folder if needed.

    Data files are renamed to avoid collisions, as a Spark task reuses file names across folders.
    """
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path)
    prefix = f"part-{uuid.uuid4().hex[:12]}-"
    for name in list_folder(spark, source):
        paths = join(source, name), join(target, name.replace("part-", prefix, 1))
        hadoop_paths = (_resolve_hadoop_path(spark, path)[1] for path in paths)
        if not file_system.rename(*hadoop_paths):
            raise OSError(f"Could not move {name} from {source} to {target}")


def create_folder(
    spark: SparkSession, path: str, *, temporary: bool = False
) -> Callable[[], None]:
    """Create a folder, which must not already exist, and return a callback that deletes it.

    A ``temporary`` folder is deleted on application exit if it still exists.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)

    def delete_folder() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return delete_folder


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any of a DataFrame's input files is at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if not file_system.exists(hadoop_path):
        return False
    uri_prefix = _normalize_uri(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )
    return any(_normalize_uri(file).startswith(uri_prefix) for file in df.inputFiles())


def _normalize_uri(uri: str) -> str:
    parts = urlparse(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
