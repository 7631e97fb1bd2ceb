"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled Hamming comparisons.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared, using XOR and
popcount, only if their popcounts differ by at most the Hamming radius.

That filter alone would leave a third of all pairs, so fingerprints are first hashed into buckets
(cells), once for each of ``radius + 1`` bit blocks. Any two within the radius match on at least one
block and share its cell. The cell count grows with the data, keeping the work linear at full recall.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import iter_text_chunks
from starledger.llm.corpus import document_key, read_table
from starledger.llm.simhash import block_masks
from starledger.operators.components import connected_components
from starledger.operators.joins import skew_aware_join
from starledger.runtime.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 2
CELL_SIZE = 4096
TILE_SIZE = 1024


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash from the XXH64 hashes of its ASCII-lowercased word shingles.

    A text shorter than ``shingle_words`` is a single shingle. Null or blank text returns zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(doc, shingle_words)
            for _, chunk in iter_text_chunks(texts)
            for doc in chunk
        ]
        return pa.array(values, pa.int64())

    return simhash_udf(text)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (``child``, ``parent``) edges that connect all fingerprints within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. ``cell_size`` and ``tile_size`` tune
    performance and do not affect the connected components.
    """
    tiles = _build_tiles(fingerprints, radius, cell_size, tile_size)
    target_popcount = F.explode(F.sequence(F.col("ones"), F.col("ones") + radius))
    lower_tiles = tiles.withColumn("reach", target_popcount).alias("lower")
    tile_pairs = lower_tiles.join(
        tiles.withColumn("reach", F.col("ones")).alias("upper").hint("merge"),
        ["block", "cell", "reach"],
    ).filter("lower.ones < upper.ones OR lower.part <= upper.part")
    # Repartition by tile pair to spread skewed cells across the cluster.
    repartitioned = tile_pairs.repartition(
        "block", "cell", "reach", "lower.ones", "lower.part", "upper.part"
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                edges = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(edges[0]):
                    yield pa.record_batch(list(edges), ["child", "parent"])

    members = repartitioned.select("lower.members", "upper.members").toDF(
        "left", "right"
    )
    return members.mapInArrow(compare_tile_pairs, "child long, parent long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all of
    its ids are null. Null and blank texts share fingerprint zero and so fall in one component.
    Duplicate rows are preserved, and an empty corpus returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_aware_join(
        fingerprints, _find_group_representatives(fingerprints, radius), ["fingerprint"]
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the lowest id.

    Null ids sort last, and a hash of the text breaks ties. Null and blank texts collapse to one row.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), radius
    )
    keyed_docs = docs.select(document_key().alias("leader"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy("leader").agg(F.first("row").alias("row"))
    return deduplicated.join(
        representatives.hint("merge"), "leader", "left_semi"
    ).select("row.*")


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the hexadecimal fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _simhash(text: str, shingle_words: int) -> int:
    """Return the bitwise majority of the shingle hashes. Lowercasing and splitting are ASCII-only."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words)
    return materialize(
        docs.select(
            document_key().alias("document"), fingerprint_col.alias("fingerprint")
        )
    )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's lowest-id document."""
    rank = F.struct(F.col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = connected_components(link_similar_fingerprints(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("rank")["document"].alias("leader")
    )
    return skew_aware_join(with_roots, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def _build_tiles(
    fingerprints: DataFrame, radius: int, cell_size: int, tile_size: int
) -> DataFrame:
    """Collect ``members`` by block, cell and popcount, salted into tiles of about ``tile_size``."""
    num_cells = max(math.ceil(fingerprints.count() / cell_size), 1)
    fingerprint_col = F.col("fingerprint")
    group_keys = ["block", "cell", "ones"]
    cell_per_block = [
        F.pmod(F.xxhash64(fingerprint_col.bitwiseAND(mask)), F.lit(num_cells))
        for mask in block_masks(radius + 1)
    ]
    bucketed = fingerprints.select(
        fingerprint_col,
        F.posexplode(F.array(*cell_per_block)).alias("block", "cell"),
        F.bit_count(fingerprint_col).alias("ones"),
    )
    tile_counts = bucketed.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64(fingerprint_col), F.coalesce("parts", F.lit(1))).alias(
        "part"
    )
    with_tile_counts = skew_aware_join(
        bucketed, materialize(tile_counts.filter(F.col("parts") > 1)), group_keys
    )
    return with_tile_counts.groupBy(*group_keys, salt).agg(
        F.collect_list(fingerprint_col).alias("members")
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return at most one edge per fingerprint in two tiles, to the minimum of its component."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    nodes, src = np.unique(
        np.concatenate([left[rows], right[columns]]), return_inverse=True
    )
    dst = np.roll(src, len(rows))
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    is_child = labels != np.arange(len(nodes))
    return nodes[is_child], nodes[labels[is_child]]
