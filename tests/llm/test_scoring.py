"""Tests for n-gram backoff scores against a pure Python reference implementation."""

import math
import string
from collections import Counter

import pytest

from starledger.llm.scoring import score_documents
from tests.llm.texts import make_corpus, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def words_in(text):
    return tuple(
        word.lower().strip(string.punctuation) for word in (text or "").split()
    )


def count_ngrams(texts, order):
    return Counter(
        words[end - n : end]
        for words in map(words_in, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def compute_reference_score(doc_id, text, get_count, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_in(text)
    end_positions = range(1, len(words) + 1)
    log_score = math.fsum(
        math.log10(score_ngram(words[max(end - order, 0) : end]))
        for end in end_positions
    )
    return (
        doc_id,
        len(words),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize("order, block_bytes", [(3, 2**23), (4, 20_000)])
def test_scores_use_leave_one_out_counts(spark, order, block_bytes):
    rows = [
        (n, f"{generate_text(n % 7, 12)}, {generate_text(n, n).title()}")
        for n in range(40)
    ] + make_edge_case_rows()
    corpus_counts = count_ngrams([text for _, text in set(rows)], order)

    def make_leave_one_out_lookup(text):
        doc_counts = count_ngrams([text], order)
        return lambda ngram: corpus_counts[ngram] - doc_counts[ngram]

    assert_same_rows(
        score_documents(make_corpus(spark, rows), order=order, block_bytes=block_bytes),
        [
            compute_reference_score(n, text, make_leave_one_out_lookup(text), order)
            for n, text in rows
        ],
    )


def test_scores_use_counts_from_separate_reference_corpus(spark):
    reference_rows = [(n, generate_text(n, 200)) for n in range(10)]
    rows = [
        reference_rows[0],
        (1, generate_text(50, 30)),
        (2, generate_text(50, 30, "south")),
        (3, None),
    ]
    counts = count_ngrams([text for _, text in reference_rows], 3)
    assert_same_rows(
        score_documents(
            make_corpus(spark, rows),
            make_corpus(spark, reference_rows),
            block_bytes=500,
        ),
        [compute_reference_score(*row, counts.__getitem__, 3) for row in rows],
    )


def test_handles_empty_corpus_and_null_text(spark):
    assert score_documents(make_corpus(spark, [])).isEmpty()
    assert_same_rows(
        score_documents(make_corpus(spark, [(1, None)])), [(1, 0, 0.0, None)]
    )
