"""Tests for trigram profiles and language prediction on held-out and edge-case texts."""

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starledger.llm import language
from tests.llm.texts import (
    make_corpus,
    preserves_colliding_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

TRAINING_ROWS = [
    (n, generate_text(n, 200, lang), lang)
    for n in range(5)
    for lang in ("north", "south")
]


def get_ngram_vector(ngram):
    packed = sum(ord(char) << language.LETTER_BITS * i for i, char in enumerate(ngram))
    return language.gram_vectors(np.array([packed], np.uint64))[0]


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = ["Añ, 12 AÑ añ!", "", "кот"]
    normalized_texts = [" añ añ añ ", "", " кот "]
    for profile, text in zip(
        language.build_text_profiles(texts, np.arange(3)), normalized_texts
    ):
        trigram_counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
        assert np.all(
            profile
            == sum(
                math.ceil(n**0.5) * get_ngram_vector(g)
                for g, n in trigram_counts.items()
            )
        )


def test_vector_binding_is_multiplicative_and_order_sensitive():
    assert np.array_equal(
        get_ngram_vector("abc") * get_ngram_vector("abd"),
        get_ngram_vector("xyc") * get_ngram_vector("xyd"),
    )
    assert abs(np.mean(get_ngram_vector("abc") * get_ngram_vector("cba"))) < 0.1


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        language.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_rejects_texts_without_letters_or_in_unseen_script(spark):
    unusable_rows = [
        (8, generate_text(8, 99, "east"), None),
        (9, None, "blank"),
        (10, "123", "blank"),
    ]
    prototypes = language.learn_prototypes(
        make_corpus(spark, TRAINING_ROWS + unusable_rows)
    )
    baseline_prototypes = language.learn_prototypes(
        make_corpus(spark, TRAINING_ROWS).coalesce(1)
    )
    assert prototypes.languages == ["north", "south"]
    assert np.array_equal(prototypes.vectors, baseline_prototypes.vectors)

    rows = [row for row in make_edge_case_rows() if row[0] != 903]
    filtered_rows = language.filter_by_language(
        make_corpus(spark, rows + unusable_rows), prototypes
    ).collect()
    assert_same_rows(
        [row[:2] for row in filtered_rows],
        [row for row in rows if len(row[1] or "") > 99],
    )
    assert preserves_colliding_columns(filtered_rows)
    predictions_df = make_corpus(spark, unusable_rows[1:]).select(
        language.predict_language(F.col("text"), prototypes)
    )
    assert [tuple(row[0]) for row in predictions_df.collect()] == [("und", 0.0)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    prediction = language.predict_language(
        F.col("text"), language.learn_prototypes(make_corpus(spark, []))
    )
    assert make_corpus(spark, TRAINING_ROWS).select(
        prediction
    ).distinct().collect() == [(("und", 0.0),)]
