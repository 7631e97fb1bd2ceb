"""Tests that the most expensive pipeline stages avoid redundant work. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from starledger.llm import language
from tests.llm.texts import generate_text


def test_training_computes_each_ngram_vector_once_per_batch(monkeypatch):
    labels = ["east", "north"] * 1500
    texts = [generate_text(n, 12, label) for n, label in enumerate(labels)]
    expected = language.build_text_profiles(texts, np.arange(len(texts)) % 2)
    encoded_ngrams = []
    original_gram_vectors = language.gram_vectors
    monkeypatch.setattr(
        language,
        "gram_vectors",
        lambda ngrams: encoded_ngrams.extend(ngrams) or original_gram_vectors(ngrams),
    )
    batch = pa.record_batch(
        {"lang": [*labels, "mute", "mute"], "text": [*texts, None, "1 2"]}
    )
    (profile_sums,) = language._sum_profiles_by_language([batch, batch[:0], batch[-2:]])
    assert profile_sums.to_pydict() == {
        "lang": ["east", "north"],
        "profile": expected.tolist(),
    }
    assert len(encoded_ngrams) == len(set(encoded_ngrams))
