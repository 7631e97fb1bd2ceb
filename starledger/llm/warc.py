"""Write pages to compressed WARC archives, and read archives in parallel by byte range.

Tasks open archives through Arrow, which supports shared disks, HDFS, S3, GCS and Azure.
"""

import io
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.llm.corpus import read_table
from starledger.llm.expressions import let
from starledger.llm.warc_records import encode_record, read_records_in_range
from starledger.operators.joins import skew_aware_join
from starledger.runtime.scratch import materialize, resolve_output_folder

ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 2**24
BUFFER_BYTES = 2**22

BASE32_ALPHABET = string.ascii_uppercase + "234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, the format used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        return F.translate(
            digits, (string.digits + string.ascii_uppercase)[:32], BASE32_ALPHABET
        )

    return let(F.sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row, and return an archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest id become
    response records, and the rest become revisit records that refer to them. Null ids sort last,
    a null ``html`` is an empty payload, and a null ``url`` is written as ``about:blank``. Empty
    input produces no files.

    Each task attempt writes its own files and never overwrites. The manifest holds the ``path``
    and ``length`` only of files from attempts Spark accepted, so use it instead of listing the folder.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", payload_digest(F.col("payload"))
    )
    duplicate_digests = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    records = skew_aware_join(captures, duplicate_digests, ["digest"]).select(
        "url",
        "payload",
        "digest",
        _record_id(F.col("page_id")).alias("record_id"),
        F.when(is_revisit, _record_id(original_id)).alias("refers_to"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (_encode_capture(date, **row) for row in rows)
        for first_member in members:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            file_system, location = _resolve_filesystem(path)
            file_system.create_dir(location.rpartition("/")[0])
            with file_system.open_output_stream(
                location, None, BUFFER_BYTES
            ) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    if archive.tell() >= archive_bytes:
                        break
                length = archive.tell()
            yield pa.record_batch({"path": [path], "length": [length]})

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the WARC archives under a folder."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(folder)
        .select("path", "length")
    )


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record of the listed archives: ``path``, ``offset``, ``headers`` and ``payload``.

    Archives are split into byte ranges without an index. Each task scans for the first record in
    its range and reads all that start in it, so each is read exactly once. Corruption fails the job.
    """
    non_empty = archives.where(F.col("length") > 0).select("path", "length")
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    ranges = non_empty.withColumn("start", F.explode(start_offsets))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_range(path: str, length: int, start: int) -> Iterator[pa.RecordBatch]:
        file_system, location = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with io.BufferedReader(
            file_system.open_input_file(location), BUFFER_BYTES
        ) as file:
            for record in read_records_in_range(
                file, length, start, start + split_bytes
            ):
                values = path, record.offset, record.headers, record.payload
                rows.append(dict(zip(schema.names, values)))
                if (
                    buffered_bytes := buffered_bytes + len(record.block)
                ) >= BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                yield from read_range(**byte_range)

    # Repartition explicitly: the range list is tiny relative to the work, so Spark cannot size tasks.
    repartitioned = ranges.repartition(max(ranges.count(), 1), "path", "start")
    return repartitioned.mapInArrow(read_partition, RECORD_SCHEMA)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and digest of records written by ``write_archives``.

    Size and digest are computed from the bytes read; a revisit uses those of the referenced response.
    """
    headers = F.col("headers")
    metadata = materialize(
        records.select(
            headers["warc-record-id"].alias("record_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("refers_to"),
            F.struct(
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                payload_digest(F.col("payload")).alias("payload_digest"),
            ).alias("content"),
        )
    )
    responses = metadata.where(F.col("record_type") == "response").select(
        "record_id", "content"
    )
    revisits = metadata.where(F.col("record_type") == "revisit").drop("content")
    resolved = skew_aware_join(
        revisits, responses.distinct().toDF("refers_to", "content"), ["refers_to"]
    )
    return resolved.unionByName(
        metadata.where(F.col("record_type") == "response")
    ).select(
        _page_id(F.col("record_id")).alias("page_id"),
        "content.*",
        "record_type",
        _page_id(F.col("refers_to")).alias("refers_to"),
    )


def archive_pages(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back each page's metadata."""
    archives = write_archives(
        read_table(spark, corpus_dir, "pages"), resolve_output_folder(spark, out_dir)
    )
    return describe_pages(read_archives(archives))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path's file system. Spark leaves paths unescaped, but Arrow requires a valid URI."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _record_id(page_id: Column) -> Column:
    return F.format_string("<urn:page:%s:%s>", page_id.cast("string"), F.col("digest"))


def _page_id(record_id: Column) -> Column:
    return F.split_part(record_id, F.lit(":"), F.lit(3)).try_cast("long")


def _encode_capture(
    date: str,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    refers_to: str | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        headers |= {"WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE}
    http_head = HTTP_HEAD.format(len(payload)).encode()
    return encode_record(headers, http_head if refers_to else http_head + payload)
