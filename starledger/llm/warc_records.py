"""Encode WARC 1.1 records (ISO 28500), one gzip member each, and read them by byte range."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
SIGNATURE = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 2**13

# Maximum size of a deflate stored (uncompressed) block before another block header is required.
MAX_STORED_BYTES = 65535


class CorruptArchiveError(ValueError):
    """Raised when bytes cannot be decoded as a compressed WARC record."""


class Record(NamedTuple):
    """A WARC record: its compressed byte range, headers keyed by lower-cased name, and block."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any leading HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 4) -> bytes:
    """Serialise and compress one record."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, level, mtime=0
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Read the records that start in ``[start, end)``, even if they extend past ``end``."""
    boundaries = (
        pos
        for pos in _find_magic_offsets(file, start, end)
        if _is_boundary(file, file_size, pos)
    )
    offset = 0 if start == 0 else next(boundaries, file_size)
    while offset < min(end, file_size):
        yield (record := read_record(file, offset))
        offset = record.end
    # The next range would skip a corrupt record as a false-positive boundary, so report it here.
    if not _is_boundary(file, file_size, offset):
        raise CorruptArchiveError(f"Damaged record at or shortly after offset {offset}")


def read_record(file: BinaryIO, offset: int) -> Record:
    """Decode the gzip member at an offset, validating its checksum, signature and declared length."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    try:
        while not decompressor.eof and SIGNATURE.startswith(content[: len(SIGNATURE)]):
            if not (compressed := file.read(READ_BYTES)):
                break
            content += decompressor.decompress(compressed)
    except zlib.error as error:
        raise CorruptArchiveError(f"No gzip member at offset {offset}") from error
    header_bytes, _, body = bytes(content).partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    block = body.removesuffix(BLANK_LINE)
    is_complete = decompressor.eof and headers.get("content-length") == str(len(block))
    if not (is_complete and header_bytes.startswith(SIGNATURE)):
        raise CorruptArchiveError(
            f"The member at offset {offset} is not one whole WARC record"
        )
    return Record(offset, file.tell() - len(decompressor.unused_data), headers, block)


def _is_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether an offset is the start of a top-level record or the end of the file.

    An archive nested in a payload may have its gzip members stored verbatim. Such a sequence must
    break within one deflate stored block, whereas top-level records continue to parse beyond it.
    """
    lookahead_end = min(offset + MAX_STORED_BYTES + 1, file_size)
    try:
        while offset < lookahead_end:
            offset = read_record(file, offset).end
    except CorruptArchiveError:
        return False
    return True


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
            yield chunk_start + pos
