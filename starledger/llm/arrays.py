"""NumPy helpers for the kernels that process Arrow batches of text on executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per kernel call, independent of batch size. A long text can exceed it.
CHUNK_BYTES = 2**18


def iter_text_chunks(
    texts: pa.Array, max_texts: int = 1024
) -> Iterator[tuple[int, list[str]]]:
    """Yield (row offset, texts) chunks without splitting any text. Nulls become empty strings."""
    texts = pc.fill_null(texts, "")
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // max_texts)
    for start, end in split_by_weight(sizes, CHUNK_BYTES):
        yield start, texts[start:end].to_pylist()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total weight exceeds ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def to_code_points(texts: Sequence[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Join texts with ``gap`` newlines around each, and return the code points and start offsets."""
    joined = ("\n" * gap).join(["", *texts, ""])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(lengths + gap) - lengths,
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``func`` once per distinct character."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    unique_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup[code_points]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
