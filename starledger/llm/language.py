"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram's vector is the element-wise product
of its letter vectors, each rotated by its position. A text's profile is the sum of its n-gram
vectors, and a language's prototype is the sum of its text profiles. Letter vectors are hashed from
code points, so any script is supported and the model has a fixed size per language.
"""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import (
    to_code_points,
    map_characters,
    splitmix64,
    iter_text_chunks,
)
from starledger.llm.corpus import read_table

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024
# Unrelated profiles have cosine similarity near 0, with standard deviation DIMENSIONS ** -0.5 = 0.022.
MIN_SCORE = 0.07

# Three 21-bit code points fit in one 64-bit integer.
GRAM_LETTERS, LETTER_BITS = 3, 21
SPACE = ord(" ")
TEXTS_AT_ONCE, GRAMS_AT_ONCE = 128, 256


class Prototypes(NamedTuple):
    """The learned languages in sorted order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(labelled_docs: DataFrame) -> Prototypes:
    """Build one prototype per ``lang``, skipping rows with a null label or no letters.

    Tasks emit only one partial sum per language and batch. The sums are integers, so the prototypes
    do not depend on partitioning. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    examples = labelled_docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    totals = (
        examples.mapInArrow(
            _sum_profiles_by_language, "lang string, profile array<long>"
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"])
    )
    rows = sorted(totals.take(MAX_LANGUAGES + 1))
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    vectors = np.array([vector for _, vector in rows], float).reshape(
        len(rows), DIMENSIONS
    )
    return Prototypes([language for language, _ in rows], _l2_normalise(vectors))


def predict_language(text: Column, prototypes: Prototypes) -> Column:
    """Return a struct of the nearest language, ``lang_pred``, and its cosine similarity, ``score``.

    The full text is scored, and scores are clipped to [0, 1]. The result is ``und`` with score 0 if
    the text is null or has no letters, or if there are no prototypes. Ties resolve to the first
    language in sorted order.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for offset, chunk in (
            iter_text_chunks(texts, TEXTS_AT_ONCE) if prototypes.languages else ()
        ):
            profiles = build_text_profiles(chunk, np.arange(len(chunk)))
            similarities = (_l2_normalise(profiles) @ prototypes.vectors.T).round(9)
            rows = np.flatnonzero([any(map(str.isalpha, text)) for text in chunk])
            label_ids[offset + rows] = similarities[rows].argmax(axis=1)
            scores[offset + rows] = similarities[rows].max(axis=1).clip(0, 1)
        fields = [pa.array(labels[label_ids], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict_batch(text)


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all learned languages. Texts that are null, empty or have no letters
    are dropped. The filter depends only on the text, so duplicate rows are kept or dropped
    together, and other columns are preserved. If there are no prototypes, the result is empty.
    """
    prediction = predict_language(F.col("text"), prototypes)
    allowed = prototypes.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and flagging the rest as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    prediction = predict_language(
        F.col("text"), learn_prototypes(docs.filter(~F.col("held_out")))
    )
    return docs.withColumn("guess", prediction).select("doc_id", "held_out", "guess.*")


def build_text_profiles(texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
    """Sum n-gram vectors into one profile per group, where ``group_ids`` maps texts to groups.

    Each n-gram is weighted by the square root of its frequency in a text, rounded up, so that a
    heavily repeated word does not dominate the profile.
    """
    vocab, gram_ids, text_ids, weights = _compute_ngram_weights(texts)
    return _sum_vectors(
        vocab, gram_ids, group_ids[text_ids], weights, group_ids.max() + 1, np.float32
    )


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Encode packed n-grams as bipolar vectors, using XOR of sign bits to multiply letter vectors."""
    word_indices = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.zeros((len(grams), len(word_indices)), np.uint64)
    for position in range(GRAM_LETTERS):
        letters = (grams >> np.uint64(LETTER_BITS * position)) & np.uint64(
            2**LETTER_BITS - 1
        )
        bits ^= splitmix64(
            splitmix64(letters)[:, None] + np.roll(word_indices, position)
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _compute_ngram_weights(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the n-gram vocabulary and sparse (n-gram id, text id, weight) arrays, in id order."""
    grams, text_ids = _extract_char_ngrams(texts)
    encoded = pa.array(grams).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_ids
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return (
        encoded.dictionary.to_numpy(),
        *np.divmod(pair_keys, len(texts)),
        np.ceil(np.sqrt(counts)),
    )


def _sum_vectors(
    vocab: np.ndarray,
    gram_ids: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    num_groups: int,
    dtype: type,
) -> np.ndarray:
    """Sum weighted n-gram vectors into one profile per group. Entries must be sorted by n-gram id."""
    profiles = np.zeros((num_groups, DIMENSIONS))
    for offset in range(0, len(vocab), GRAMS_AT_ONCE):
        vectors = gram_vectors(vocab[offset : offset + GRAMS_AT_ONCE])
        chunk = slice(*np.searchsorted(gram_ids, [offset, offset + GRAMS_AT_ONCE]))
        indices = group_ids[chunk] * len(vectors) + gram_ids[chunk] - offset
        matrix = np.bincount(
            indices, weights[chunk], num_groups * len(vectors)
        ).reshape(num_groups, -1)
        profiles += matrix.astype(dtype) @ vectors
    return profiles


def _extract_char_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed character n-grams and the index of the text each came from.

    Letters are lowercased, and runs of other characters collapse to a single space.
    """
    code_points, starts = to_code_points([f" {text} " for text in texts], gap=0)
    letters = map_characters(code_points, _letter_or_space, np.uint32)
    keep_mask = letters != SPACE
    keep_mask[1:] |= letters[:-1] != SPACE
    keep_mask[starts] = True
    text_ids = np.repeat(
        np.arange(len(texts)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
    letters = letters[keep_mask].astype(np.uint64)

    num_grams = max(len(letters) - GRAM_LETTERS + 1, 0)
    grams = np.zeros(num_grams, np.uint64)
    for position in range(GRAM_LETTERS):
        grams |= letters[position : position + num_grams] << np.uint64(
            LETTER_BITS * position
        )
    within_text = text_ids[:num_grams] == text_ids[GRAM_LETTERS - 1 :]
    return grams[within_text], text_ids[:num_grams][within_text]


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one summed profile per language and batch.

    Weights are aggregated first, so each n-gram's vector is computed only once per batch.
    """
    for batch in filter(len, batches):
        labels = batch["lang"].to_numpy(zero_copy_only=False)
        languages, label_ids = np.unique(labels, return_inverse=True)
        num_langs, partial_sums = len(languages), []
        for offset, texts in iter_text_chunks(batch["text"]):
            vocab, gram_ids, text_ids, weights = _compute_ngram_weights(texts)
            pair_keys = pa.array(
                gram_ids * num_langs + label_ids[offset + text_ids]
            ).dictionary_encode()
            gram_ids, lang_ids = np.divmod(pair_keys.dictionary.to_numpy(), num_langs)
            totals = np.bincount(pair_keys.indices.to_numpy(), weights)
            partial_sums.append((vocab[gram_ids], lang_ids, totals))
        grams, lang_ids, weights = map(np.concatenate, zip(*partial_sums))
        order = np.argsort(grams)
        vocab, gram_ids = np.unique(grams[order], return_inverse=True)
        sums = _sum_vectors(
            vocab, gram_ids, lang_ids[order], weights[order], num_langs, np.float64
        )
        if (is_nonzero := sums.any(axis=1)).any():
            profiles = list(sums[is_nonzero].astype(np.int64))
            yield pa.record_batch(
                {"lang": list(languages[is_nonzero]), "profile": profiles}
            )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
