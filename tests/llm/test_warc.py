"""Tests that WARC archives round-trip and each record is read exactly once at any split size."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from starledger.llm import warc
from starledger.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from starledger.operators.frames import create_literal_df
from tests.llm.texts import generate_text, add_colliding_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_in_ranges(data, split_bytes):
    return [
        record.block
        for start in range(0, len(data), split_bytes)
        for record in read_records_in_range(
            io.BytesIO(data), len(data), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("width", [7, 100, 4096, 10**6])
def test_magic_bytes_and_nested_archives_in_payloads_are_not_record_boundaries(width):
    nested_archive = b"".join(encode_record({}, b"inner %d" % n) for n in range(5))
    random_bytes = random.Random(1).randbytes(70_000)
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        nested_archive,
        random_bytes,
        b"\r\n\r\n",
        nested_archive,
    ]
    data = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert nested_archive in data and read_in_ranges(data, width) == blocks


@pytest.mark.parametrize("width", [10, 60, 10**6])
def test_corrupt_record_raises_error(width):
    members = [encode_record({}, b"record %d" % n) for n in range(4)]
    for i in range(len(members)):
        # Deliberately corrupt the record's gzip magic bytes.
        corrupt_data = b"".join(
            [*members[:i], b"??" + members[i][2:], *members[i + 1 :]]
        )
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupt_data, width)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_revisit_bytes
):
    shared_html = "<p>é😀\r\n\r\nWARC/1.1</p>"
    long_text = generate_text(1, 70_000)
    rows = [
        (7, "http://a.example/x y\r\nInjected: 1", shared_html),
        (-3, None, shared_html),
        (None, "http://b.example/", shared_html),
        *[(4, "http://é.example/", long_text)] * 2,
        (5, "", None),
        (6, None, ""),
    ]
    refers_to = {7: -3, None: -3} | ({} if min_revisit_bytes else {6: 5})
    pages_df = add_colliding_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    ).coalesce(2)
    output_dir = tmp_path / "new folder"
    archives_df = warc.write_archives(
        pages_df, str(output_dir), None, min_revisit_bytes, archive_bytes=500
    )

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        return page_id, len(payload), digest, record_type, refers_to.get(page_id)

    records_df = warc.read_archives(archives_df, split_bytes=50_000)
    assert_same_rows(
        warc.describe_pages(records_df), [make_expected_row(*row) for row in rows]
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert content.count(shared_html.encode()) == 1 and b"\r\nInjected" not in content
    assert warc.read_archives(
        warc.list_archives(spark, str(output_dir))
    ).count() == len(rows)


def test_archive_pages_handles_empty_input(spark, tmp_path):
    create_literal_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages"))
    assert warc.archive_pages(spark, tmp_path).isEmpty()
