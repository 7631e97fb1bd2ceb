"""Tests for quality signals against a Python reference, rule ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starledger.llm import quality
from starledger.llm.corpus import read_table
from starledger.llm.quality import Rule, RuleProfile
from tests.llm.texts import (
    make_corpus,
    preserves_colliding_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan


def compute_reference_counts(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    is_rejected = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_rejected,
    )


def test_quality_signals_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "c\n", "\n", " \n", "#é ", "\t", "<b>\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=3 * n))) for n in range(50)
    ] + make_edge_case_rows()
    signals_df = quality.compute_quality_signals(make_corpus(spark, rows))
    assert "Python" not in get_physical_plan(signals_df)
    assert_same_rows(
        signals_df.drop("kept"), [compute_reference_counts(*row) for row in rows]
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    valid_text = generate_text(1, 80)
    texts_by_rule = {
        None: valid_text,
        "too_short": None,
        "repetitive": f"{valid_text} {valid_text}",
        "symbols": valid_text.replace(" ", "# "),
        "capitals": valid_text.upper(),
        "few_letters": valid_text.replace(" ", "1234567 "),
        "word_length": valid_text.replace(" ", "abcdefghijklmnop "),
        "duplicate_lines": generate_text(2, 200) + "\nmenu" * 9,
        "broken_encoding": valid_text.replace("th", "\ufffd"),
    }
    rows = [
        (n, text, rule_name)
        for n, (rule_name, text) in enumerate(texts_by_rule.items())
    ]
    result_rows = quality.apply_rules(make_corpus(spark, rows)).collect()
    assert all(
        row.rejected_by == row.lang and row.kept == (row.lang is None)
        for row in result_rows
    )
    assert len(result_rows) == len(texts_by_rule) and preserves_colliding_columns(
        result_rows
    )
    assert quality.apply_rules(make_corpus(spark, [])).isEmpty()


def test_rules_are_profiled_and_ordered_by_rejection_rate_per_cost(spark):
    docs_df = make_corpus(
        spark, [(n, "x" * (n % 4) + generate_text(n, 3000)) for n in range(100)]
    )
    noop_rule = Rule("never", lambda text: text == "")
    expensive_rule = Rule(
        "dear", lambda text: quality.BASE_RULES[1].rejects(text) | text.startswith("x")
    )
    cheap_rule = Rule("cheap", lambda text: text.startswith("xx"))
    profiles = quality.profile_rules(docs_df, [noop_rule, expensive_rule, cheap_rule])
    assert [profile.rejection_rate for profile in profiles] == [0, 0.75, 0.5]
    assert quality.order_rules(profiles) == [cheap_rule, expensive_rule, noop_rule]
    assert quality.order_rules(
        [RuleProfile(expensive_rule, 0, 9), RuleProfile(noop_rule, 0, 1)]
    ) == [noop_rule, expensive_rule]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("all", F.isnotnull),
        Rule("fails", lambda text: F.raise_error(text) == 1),
    ]
    result_df = make_corpus(spark, [(1, "text")]).select(
        quality.first_rejection(F.col("text"), rules)
    )
    assert_same_rows(result_df, [("all",)])


def test_quality_filter_matches_labels_for_documents_meeting_min_length(
    spark, medium_dir
):
    quality_df = quality.document_quality(spark, medium_dir).filter("n_words >= 50")
    labelled_df = quality_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
