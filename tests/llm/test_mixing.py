"""Tests that Poisson resampling meets the target source weights regardless of partitioning."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from starledger.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from starledger.operators.frames import create_literal_df
from tests.llm.texts import (
    make_corpus,
    preserves_colliding_columns,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows


def test_poisson_quantile_matches_reference_including_large_means(spark):
    def compute_reference_quantile(probability, mean):
        cdf = 0
        for k in count():
            cdf += (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            )
            if cdf > probability:
                return k

    cases = [
        (p, m)
        for p in (1e-9, 0.3, 0.5, 0.999999)
        for m in (0.0, 0.01, 1.0, 7.5, 5000.0)
    ]
    cases_df = create_literal_df(spark, cases, "draw double, mean double")
    quantiles_df = cases_df.withColumn(
        "k", poisson_quantile(F.col("draw"), F.col("mean"))
    )
    assert_same_rows(
        quantiles_df, [(*case, compute_reference_quantile(*case)) for case in cases]
    )


def test_mix_matches_weights_and_order_is_independent_of_partitioning(any_scale):
    sources = ["web"] * 6000 + ["books"] * 300 + [None] * 700 + ["unlisted"] * 100
    docs_df = make_corpus(
        any_scale, [(n, "same size", None, name) for n, name in enumerate(sources)]
    )
    weights = {"web": 2, "books": 1, None: 1, "absent": 5}
    mixed_rows, repartitioned_rows = (
        collect_rows(
            mix_sources(df, weights, epochs=2).select(
                "shuffle_key", "source", "copy_no"
            )
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert mixed_rows == repartitioned_rows and mixed_rows == sorted(
        mixed_rows, key=lambda row: row[0]
    )
    expected_shares = {"web": 0.5, "books": 0.25, None: 0.25}
    for sample, size in ((mixed_rows, 2 * len(sources)), (mixed_rows[:4000], 4000)):
        counts = Counter(source for _, source, _ in sample)
        assert counts == pytest.approx(
            {name: size * s for name, s in expected_shares.items()}, rel=0.08
        )


def test_default_weights_use_sqrt_of_size_and_are_zero_for_empty_sources(spark):
    docs_df = make_corpus(
        spark, [(1, "x" * 9, None, "large"), (2, "x", None, "small"), (3, None)]
    )
    expected = [
        ("large", 9, 0.75, 7.5 / 9),
        ("small", 1, 0.25, 2.5),
        (None, 0, 0.0, 0.0),
    ]
    assert_same_rows(compute_sampling_rates(docs_df), expected)


def test_mix_preserves_edge_case_rows_and_handles_empty_corpus(spark):
    mixed_rows = mix_sources(
        make_corpus(spark, make_edge_case_rows()), epochs=20
    ).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} == set(
        make_edge_case_rows()
    ) and preserves_colliding_columns(mixed_rows)
    assert mix_sources(make_corpus(spark, [])).isEmpty()
