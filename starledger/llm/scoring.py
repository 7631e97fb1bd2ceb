"""Language-model scoring with stupid backoff (Brants et al., 2007), computed as a distributed join.

1. Documents are hash-partitioned into blocks of a few megabytes and exploded into n-grams.
2. N-gram counts are pre-aggregated per block and shuffled to shards by n-gram hash.
3. Each shard sums the partial counts and joins the totals to the n-grams it received.
4. The totals are shuffled back to their blocks, where backoff scores are summed per document.

The model is never broadcast or collected, and even the most common word is sent to its shard only
once per block. Data is packed into binary columns per block and shard, at 4-5 bytes per n-gram.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import expand_ranges, splitmix64
from starledger.llm.corpus import read_table

NGRAM_ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 6 * 1024**2
ROW_BYTES = 32

# An n-gram's key is its shard id plus this many more bits of its hash. A shard holds about a
# million n-grams of each order at any corpus size, so about one in a million has a key collision.
KEY_BITS = 40
MAX_SHARDS = 2 ** (64 - KEY_BITS)

COUNTS_SCHEMA = "block long, n long, shard long, keys binary, counts binary"
TOTALS_SCHEMA = "block long, n long, shard long, totals binary"
SCORES_SCHEMA = "doc_id long, copies long, n_words long, log_score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (base 10) and ``perplexity`` for each row.

    N-gram counts come from ``training``. By default they are leave-one-out counts over ``docs``, so
    a document's own n-grams cannot inflate its score. Rows with the same id and text are counted
    once and get identical scores.

    Words are split on whitespace, lowercased and stripped of punctuation. An out-of-vocabulary word
    backs off once more, to 1 / (total counted words + 1). Null or empty text has no words, a
    ``log_score`` of 0 and a null ``perplexity``. An empty corpus returns no rows.
    """
    corpus = _with_roles(docs, counted=training is None, scored=True)
    if training is not None:
        corpus = corpus.union(_with_roles(training, counted=True, scored=False))
    corpus_bytes = corpus.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    block_count = math.ceil(corpus_bytes / block_bytes)
    model = _ShardedModel(order, backoff, shards=min(block_count, MAX_SHARDS))

    # Block assignment depends only on row values, so a recomputed block looks up the same n-grams.
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count))
    blocks = (
        corpus.withColumn("block", block_id)
        .repartition("block")
        .groupBy("block", *corpus.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("block")
    )
    partial_counts = blocks.applyInArrow(
        lambda block: model.count_block(block), COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("n", "shard").applyInArrow(
        _join_totals, TOTALS_SCHEMA
    )
    scores = blocks.cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, block_totals: model.score_block(block, block_totals),
        SCORES_SCHEMA,
    )
    row_scores = scores.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    perplexity = F.pow(10.0, -F.try_divide("log_score", "n_words"))
    return row_scores.select(
        "doc_id", "n_words", "log_score", perplexity.alias("perplexity")
    )


def document_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document in the corpus with a leave-one-out trigram model."""
    return score_documents(read_table(spark, corpus_dir, "documents"))


def _with_roles(docs: DataFrame, counted: bool, scored: bool) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(counted).alias("counted"),
        F.lit(scored).alias("scored"),
    )


@dataclass(frozen=True)
class _ShardedModel:
    """The per-block steps of the model: counting before the join and scoring after it."""

    order: int
    backoff: float
    shards: int

    def count_block(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct n-gram keys and partial counts, one row per order and shard."""
        word_hashes, lengths = _hash_words(block["text"])
        weights = np.repeat(block["counted"].to_numpy(), lengths)
        rows = []
        for n, (keys, key_indices) in enumerate(self._ngrams(word_hashes, lengths)):
            counts = np.bincount(key_indices, weights)
            shards, starts = np.unique(keys >> np.uint64(KEY_BITS), return_index=True)
            for shard, start, end in zip(
                shards.tolist(), starts, [*starts[1:], len(keys)]
            ):
                deltas = np.diff(keys[start:end], prepend=np.uint64(0))
                rows.append(
                    (
                        block["block"][0],
                        n,
                        shard,
                        _pack(deltas),
                        _pack(counts[start:end]),
                    )
                )
        types = [pa.int64()] * 3 + [pa.binary()] * 2
        columns = [
            pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
        ]
        return pa.table(columns, ["block", "n", "shard", "keys", "counts"])

    def score_block(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Score each word by its longest n-gram seen in other documents; sum logs per document."""
        word_hashes, lengths = _hash_words(block["text"])
        doc_indices = np.repeat(np.arange(len(block)), lengths)
        positions = expand_ranges(np.zeros_like(lengths), lengths)
        is_counted = block["counted"].to_numpy()[doc_indices]
        totals = totals.sort_by("shard")
        score = context_count = np.zeros(0)
        for n, (keys, key_indices) in enumerate(self._ngrams(word_hashes, lengths)):
            packed = totals.filter(pc.field("n") == n)["totals"].to_pylist()
            corpus_count = np.concatenate([np.zeros(0), *map(_unpack, packed)])[
                key_indices
            ]
            doc_ngram_ids = np.unique(
                doc_indices * len(keys) + key_indices, return_inverse=True
            )[1]
            count = corpus_count - np.bincount(doc_ngram_ids, is_counted)[doc_ngram_ids]
            if n == 0:
                score, context_count = 1 / (count + 1), count
                continue
            ngram_score = np.where(
                count > 0, count / np.maximum(context_count, 1), self.backoff * score
            )
            score = np.where(positions >= n - 1, ngram_score, score)
            context_count = np.roll(count, 1)
        log_score = np.bincount(doc_indices, np.log10(score), len(block)).astype(float)
        scores = block.select(["doc_id", "copies"]).append_column("n_words", [lengths])
        return scores.append_column("log_score", [log_score]).filter(block["scored"])

    def _ngrams(
        self, word_hashes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each n from 0, yield sorted n-gram keys and the index of the one ending at each word.

        The empty n-gram ends at every word, so its count is the number of words. Words too early
        in their text to end an n-gram map to key zero.
        """
        positions = expand_ranges(np.zeros_like(lengths), lengths)
        hashes = np.zeros_like(word_hashes)
        for n in range(self.order + 1):
            shard = (hashes >> np.uint64(KEY_BITS)) % np.uint64(self.shards)
            keys = (shard << np.uint64(KEY_BITS)) | (
                hashes & np.uint64(2**KEY_BITS - 1)
            )
            yield np.unique(keys, return_inverse=True)
            hashes = splitmix64(np.roll(hashes, 1) + word_hashes) * (positions >= n)


def _join_totals(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts per n-gram and return each block's totals in its key order."""
    keys = [np.cumsum(_unpack(packed)) for packed in shard["keys"].to_pylist()]
    counts = np.concatenate([_unpack(packed) for packed in shard["counts"].to_pylist()])
    key_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    count_table = np.bincount(key_indices, counts.astype(float))
    block_totals = np.split(
        count_table[key_indices],
        np.cumsum([len(block_keys) for block_keys in keys])[:-1],
    )
    totals = pa.array(map(_pack, block_totals))
    return shard.select(["block", "n", "shard"]).append_column("totals", totals)


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's word count, hashing each distinct token only once."""
    tokens = pc.utf8_split_whitespace(texts.combine_chunks())
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    normalised = pc.utf8_trim(pc.utf8_lower(words.dictionary), string.punctuation).cast(
        pa.binary()
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, normalised.to_numpy(False)),
        np.uint64,
        len(normalised),
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers with Zstandard, byte-shuffling first to group the zero high bytes."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()
