"""Tests for listed URL rules on hand-written cases and mined rules against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starledger.llm import urls
from starledger.operators.frames import create_literal_df
from tests.llm.texts import preserves_colliding_columns, add_colliding_columns
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("rule_tokens", [8, 2])
def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    spark, rule_tokens
):
    rng = random.Random(3)
    labelled_rows = []
    total_counts = Counter()
    unwanted_counts = Counter()
    for page_id in range(600):
        site = rng.choice(["casino", "free", "news", "shop"])
        segment = rng.choice(["win", "faq", "a"])
        is_unwanted = rng.random() < (
            0.95 if site == "casino" or site + segment == "freewin" else 0.05
        )
        labelled_rows.append(
            (f"http://{site}.example/{segment}/{page_id}", is_unwanted)
        )
        tokens = sorted([f"host:{site}", "host:example", f"path:{segment}"])
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    strong_rules = [
        s
        for s in unwanted_counts
        if unwanted_counts[s] >= 10 and unwanted_counts[s] >= 0.7 * total_counts[s]
    ]
    minimal_rules = [
        s
        for s in strong_rules
        if not any(set(other) < set(s) for other in strong_rules)
    ]
    labelled_df = create_literal_df(
        spark, labelled_rows * 2 + [(None, None)], "url string, unwanted boolean"
    )
    mined_rules = collect_rows(urls.mine_rules(labelled_df, rule_tokens=rule_tokens))
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:win")]
    assert_same_rows(
        [(tuple(tokens), *metrics) for tokens, *metrics in mined_rules],
        [
            (
                s,
                unwanted_counts[s] / len(labelled_rows),
                unwanted_counts[s] / total_counts[s],
            )
            for s in minimal_rules
        ],
    )


def test_mines_rules_exceeding_fp_growth_token_limit(spark):
    # The URLs are synthetic. Every eight-word subset has only 50% confidence.
    words = list("abcdefghi")
    labelled_rows = [
        (f"http://192.0.2.1/{'/'.join(path)}/{page_id}", path == words)
        for path in [words, *combinations(words, 8)]
        for page_id in range(10)
    ]
    mined_rules_df = urls.mine_rules(
        create_literal_df(spark, labelled_rows, "url string, unwanted boolean")
    )
    assert mined_rules_df.collect() == [([f"path:{word}" for word in words], 0.1, 1.0)]


def test_longest_listed_rule_takes_precedence_over_mined_rules(any_scale):
    long_host = "a." * 20_000 + "com"
    cases = [
        (
            "http://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://Éx.org?u=http://a.com/de/", "Éx.org", "", None, "allow"),
        (f"x://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        ("http://free.org/win", "free.org", "/win", "org/", "allow"),
        *[("http://free-x.net/WIN/2", "free-x.net", "/WIN/2", None, "block")] * 2,
        ("http://win.net/free", "win.net", "/free", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_colliding_columns(
        create_literal_df(any_scale, [case[:1] for case in cases], "url string")
    )
    mined_rules_df = create_literal_df(
        any_scale, [(["host:free", "path:win"], 0.1, 0.9)], urls.MINED_SCHEMA
    )
    classified_rows = urls.classify_urls(
        pages_df, urls.create_listed_rules(any_scale), mined_rules_df
    ).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in classified_rows], cases
    )
    assert preserves_colliding_columns(classified_rows)


def test_rule_mining_and_classification_handle_empty_input(spark):
    empty_df = create_literal_df(spark, [], "url string, unwanted boolean")
    mined_rules_df = urls.mine_rules(empty_df)
    assert urls.classify_urls(
        empty_df, urls.create_listed_rules(spark, []), mined_rules_df
    ).isEmpty()
