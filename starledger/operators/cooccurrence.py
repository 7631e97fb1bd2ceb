"""Item co-occurrence counts, computed without exploding each basket into pairs."""

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tile shape for the matrix multiplication. Tiling bounds task memory regardless of catalogue size
# and keeps every count small enough to be exact in float32.
TILE_BASKETS, TILE_ITEMS = 10_000, 512


def count_item_pairs(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Count the baskets containing each pair of integer items ``item_a < item_b``, as ``baskets``.

    The counts are ``A.T @ A``, where ``A`` is the basket-by-item incidence matrix. Each task
    computes partial products for its baskets and Spark sums them, so a large basket produces no
    more rows than there are item pairs in the catalogue.
    """
    return (
        df.filter(F.col(basket).isNotNull())
        .groupBy(basket)
        .agg(F.collect_set(F.col(item).cast("long")).alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
        .mapInArrow(_partial_products, "item_a bigint, item_b bigint, baskets bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _partial_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, TILE_BASKETS):
            yield from _tile_products(batch.column("items").slice(offset, TILE_BASKETS))


def _tile_products(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    basket_idx = baskets.value_parent_indices().to_numpy()
    items, item_idx = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    tile_idx, col_idx = np.divmod(item_idx, TILE_ITEMS)
    tiles = [
        (basket_idx[tile_idx == i], col_idx[tile_idx == i]) for i in np.unique(tile_idx)
    ]
    for a, b in combinations_with_replacement(range(len(tiles)), 2):
        shared_baskets = np.intersect1d(tiles[a][0], tiles[b][0])
        left = _build_incidence_tile(shared_baskets, *tiles[a])
        product = (
            np.triu(left.T @ left, 1)
            if a == b
            else left.T @ _build_incidence_tile(shared_baskets, *tiles[b])
        )
        rows, cols = np.nonzero(product)
        yield pa.record_batch(
            {
                "item_a": items[a * TILE_ITEMS + rows],
                "item_b": items[b * TILE_ITEMS + cols],
                "baskets": product[rows, cols].astype(np.int64),
            }
        )


def _build_incidence_tile(
    selected_baskets: np.ndarray, baskets: np.ndarray, col_idx: np.ndarray
) -> np.ndarray:
    """Build one tile of the incidence matrix, with one row per selected basket."""
    matrix = np.zeros((len(selected_baskets), TILE_ITEMS), dtype=np.float32)
    mask = np.isin(baskets, selected_baskets)
    matrix[np.searchsorted(selected_baskets, baskets[mask]), col_idx[mask]] = 1
    return matrix
