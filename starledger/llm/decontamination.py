"""Detect benchmark passages in documents, tolerating case changes, punctuation and small edits.

Each benchmark item is split into overlapping windows so that partial copies also match. Executors
generate the windows and write them in blocks to the shared scratch folder. The corpus is scanned
once, without a shuffle, by tasks that load and index one block at a time.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import to_code_points, map_characters, iter_text_chunks
from starledger.llm.corpus import document_key, read_table
from starledger.llm.qgrams import PatternIndex, Q
from starledger.operators.frames import create_literal_df
from starledger.runtime import files
from starledger.runtime.scratch import materialize, create_scratch_folder

BLOCK_WINDOWS = 2**16
# Approximate amount of corpus data a task buffers for each pass over the blocks.
BUFFER_BYTES = 2**26
SPACE = ord(" ")
MATCH_SCHEMA = """
    document struct<doc_id: long, text_hash: long>, item_id long, start long, end long, edits long
"""


@dataclass(frozen=True)
class PassageMatchConfig:
    """Matching rules, applied to text normalised to lowercase letters, digits and single spaces.

    An item's windows start every ``stride`` characters, and each matches with at most
    ``error_rate`` of its characters edited. A run of ``excerpt_words`` words that contains no such
    window becomes its own window, as does an item shorter than ``window``.

    Short windows are prone to false positives, so those under ``min_chars`` must match exactly on
    word boundaries, and those under ``Q`` characters must match a whole line.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.1
    min_chars: int = 32
    excerpt_words: int = 13

    def __post_init__(self) -> None:
        if not (Q <= self.min_chars <= self.window and 0 < self.stride <= self.window):
            raise ValueError(
                f"Windows must hold min_chars, at least {Q}, and leave no gaps"
            )
        if self.excerpt_words < 1:
            raise ValueError("An excerpt must have at least one word")

    def windows(self, item: str) -> list[str]:
        """Split a benchmark item into distinct normalised search patterns."""
        chars = _normalise_texts([item], gap=1)[0]
        starts, ends = (bounds.tolist() for bounds in _word_bounds(chars))
        if not starts:
            return []
        last_offset = max(ends[-1] - self.window, starts[0])
        offsets = [*range(starts[0], last_offset, self.stride), last_offset]
        spans = [(offset, ends[-1]) for offset in offsets]
        for start, end in zip(starts, ends[self.excerpt_words - 1 :]):
            if (
                start > last_offset
                or offsets[bisect_left(offsets, start)] + self.window > end
            ):
                spans.append((start, end))
        text = _decode_code_points(chars)
        return sorted(
            {text[start : min(start + self.window, end)] for start, end in spans}
        )


class _WindowIndex:
    """Search index for one block: q-grams for long windows, exact-match lookup for short ones."""

    def __init__(
        self, item_ids: Sequence, windows: Sequence[str], matching: PassageMatchConfig
    ):
        self.item_ids = pa.array(item_ids, pa.int64())
        is_long = np.array([len(window) >= matching.min_chars for window in windows])
        self.long = np.flatnonzero(is_long)
        self.short = {}
        for window_id in np.flatnonzero(~is_long):
            self.short.setdefault(windows[window_id], []).append(window_id)
        self.short_lengths = set(map(len, self.short))
        patterns = [
            to_code_points([windows[window_id]], gap=0)[0] for window_id in self.long
        ]
        self.grams = PatternIndex(patterns, matching.error_rate) if patterns else None
        self.gap = int(self.grams.stride) if patterns else 1

    def search(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield (row, item id, start, end, edits) arrays for the window matches in ``texts``."""
        chars, offset_map, text_starts = _normalise_texts(texts, self.gap)
        lengths = np.array([len(text) for text in texts])
        fuzzy_matches = self.grams.search(chars) if self.grams else ()
        matches = (
            (self.long[pattern_ids], *fields) for pattern_ids, *fields in fuzzy_matches
        )
        if self.short:
            line_ids = np.cumsum(to_code_points(texts, self.gap)[0] == ord("\n"))[
                offset_map
            ]
            matches = chain(matches, self._search_short(chars, line_ids))
        for window_ids, starts, ends, edits in matches:
            rows = (
                np.searchsorted(text_starts, offset_map[(starts + ends) // 2], "right")
                - 1
            )
            bounds = (
                offset_map.take([starts, ends - 1], mode="clip") - text_starts[rows]
            )
            start, last = bounds.clip(0, lengths[rows] - 1)
            yield rows, self.item_ids.take(window_ids), start, last + 1, edits.astype(
                np.int64
            )

    def _search_short(
        self, chars: np.ndarray, line_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Find exact matches of short windows on word boundaries, or as whole lines if under ``Q``."""
        text, (starts, ends) = _decode_code_points(chars), _word_bounds(chars)
        is_line_break = np.diff(line_ids[starts], prepend=-1, append=-1) != 0
        line_bounds = starts[is_line_break[:-1]], ends[is_line_break[1:]]
        for length in self.short_lengths:
            span_starts, span_ends = (starts, ends) if length >= Q else line_bounds
            span_starts = np.intersect1d(
                span_starts, span_ends - length, assume_unique=True
            )
            if length < Q:
                span_starts = span_starts[
                    line_ids[span_starts] == line_ids[span_starts + length - 1]
                ]
            matches = [
                (window_id, start, start + length, 0)
                for start in span_starts.tolist()
                for window_id in self.short.get(text[start : start + length], ())
            ]
            if matches:
                yield np.array(matches).T


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: PassageMatchConfig = PassageMatchConfig(),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return one row per ``document`` key and matching benchmark ``item_id``.

    ``start`` and ``end`` span all matches, as code point offsets into the original text, and
    ``edits`` is the minimum edit distance of any matched window. Null and empty texts on either
    side never match. Duplicate documents and items are reported once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    keyed_docs = texts.select(document_key().alias("document"), "text")
    matches = _search(
        keyed_docs, _write_window_blocks(benchmark, matching, block_windows), matching
    )
    aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    return matches.groupBy("document", "item_id").agg(*aggs)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: PassageMatchConfig = PassageMatchConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the matched benchmark ``passages``, sorted by item.

    Duplicate rows and other columns are preserved. If the benchmark is empty, no row is flagged.
    """
    passages = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "edits"))
    )
    by_document = find_passages(docs, benchmark, matching).groupBy("document")
    matches = materialize(by_document.agg(passages.alias("found")))
    packed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    row = F.col("row").withField("contaminated", F.col("found").isNotNull())
    row = row.withField("passages", F.coalesce("found", F.array()))
    return (
        packed.join(matches, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: PassageMatchConfig = PassageMatchConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    matched_keys = materialize(
        find_passages(docs, benchmark, matching).select("document").distinct()
    )
    packed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return packed.join(matched_keys, "document", "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and their offsets."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "passages"
    )


def _write_window_blocks(
    benchmark: DataFrame, matching: PassageMatchConfig, size: int
) -> list[str]:
    """Write windows and item ids in hash partitions of about ``size`` rows, and return their paths."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                item_windows = pa.array(
                    map(matching.windows, texts), pa.list_(pa.string())
                )
                item_ids = batch["item_id"][offset:].take(
                    item_windows.value_parent_indices()
                )
                yield pa.record_batch(
                    {"item_id": item_ids, "window": item_windows.flatten()}
                )

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    windows = materialize(
        items.mapInArrow(extract_windows, "item_id long, window string").distinct()
    )
    if not (num_blocks := ceil(windows.count() / size)):
        return []
    folder = files.join(create_scratch_folder(benchmark.sparkSession), "windows")
    bucketed = windows.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "window"), F.lit(num_blocks))
    )
    bucketed.repartition("block").write.partitionBy("block").parquet(folder)
    non_empty_blocks = bucketed.select("block").distinct().collect()
    return [files.join(folder, f"block={block}") for (block,) in non_empty_blocks]


def _search(
    keyed_docs: DataFrame, block_paths: Sequence[str], matching: PassageMatchConfig
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(maxsize=1)(_load_block)
        for buffer in _buffer_batches(batches):
            for block_path in block_paths:
                yield from _iter_matches(buffer, load_cached(block_path, matching))

    if not block_paths:
        return create_literal_df(keyed_docs.sparkSession, [], MATCH_SCHEMA)
    return materialize(keyed_docs.mapInArrow(search_partition, MATCH_SCHEMA))


def _load_block(folder: str, matching: PassageMatchConfig) -> _WindowIndex:
    # Spark leaves paths unescaped, but Arrow requires a percent-encoded URI.
    uri = folder if folder.startswith("/") else quote(folder, safe=":/@")
    filesystem, path = FileSystem.from_uri(uri)
    block = pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    )
    return _WindowIndex(
        block["item_id"].to_pylist(), block["window"].to_pylist(), matching
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer about ``BUFFER_BYTES`` of batches at a time to avoid reindexing blocks per batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _iter_matches(
    batches: Iterable[pa.RecordBatch], index: _WindowIndex
) -> Iterator[pa.RecordBatch]:
    names = ["document", "item_id", "start", "end", "edits"]
    for batch in batches:
        for offset, texts in iter_text_chunks(batch["text"]):
            for rows, *match_columns in index.search(texts):
                yield pa.record_batch(
                    [batch["document"].take(offset + rows), *match_columns], names
                )


def _word_bounds(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in normalised text."""
    boundaries = np.flatnonzero(np.diff(chars > SPACE)) + 1
    return boundaries[::2], boundaries[1::2]


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _normalise_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else SPACE


def _normalise_texts(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-delimited normalised code points, their original offsets and each text's start."""
    code_points, starts = to_code_points(texts, gap)
    chars = map_characters(code_points, _normalise_character, np.uint32)
    chars[np.append(starts, len(code_points))[:, None] - np.arange(1, gap + 1)] = 0
    keep_mask = chars != SPACE
    keep_mask[1:] |= chars[:-1] > SPACE
    offset_map = np.flatnonzero(keep_mask)
    return chars[offset_map], offset_map, starts
