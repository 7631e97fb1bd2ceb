"""Tests that the q-gram filter has no false negatives and injected benchmark passages are detected.

Passages are deliberately corrupted for the tests.
"""

import random

import numpy as np
import pytest

from starledger.llm import qgrams
from starledger.llm.decontamination import (
    decontaminate,
    find_passages,
    flag_contaminated,
)
from starledger.operators.frames import create_literal_df
from tests.llm.texts import (
    make_corpus,
    edit_distance,
    preserves_colliding_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = {
    1: generate_text(1, 40),
    2: generate_text(2, 9, "east"),
    3: None,
    4: "",
    5: "an er",
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(
        spark, list(items.items()) * 2, "item_id bigint, text string"
    )


@pytest.mark.parametrize("hits_at_once", [2**20, 16])
def test_search_matches_brute_force_alignment(hits_at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(4)
    alphabet = [1, 2, 3, 257]
    match_count = 0
    patterns = [rng.choices(alphabet, k=length) for length in (64, 64, 50, 33, 8)]
    index = qgrams.PatternIndex(list(map(np.array, patterns)), error_rate=0.1)
    for _ in range(80):
        mutated = list(rng.choice(patterns))
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        text = [0] * 7 + rng.choices(alphabet, k=rng.randrange(30)) + mutated + [0] * 7
        min_edits = {}
        for matches in index.search(np.array(text, np.uint32)):
            for pattern_id, start, end, edits in zip(*matches):
                assert (
                    edit_distance(patterns[pattern_id], text[start:end])
                    <= index.budgets[pattern_id]
                )
                min_edits[pattern_id] = min(edits, min_edits.get(pattern_id, edits))
        distances = [
            edit_distance(pattern, text, anywhere=True) for pattern in patterns
        ]
        assert min_edits == {
            n: d for n, d in enumerate(distances) if d <= index.budgets[n]
        }
        match_count += len(min_edits)
    assert match_count > 30


def test_removes_exact_fuzzy_and_partial_matches_and_keeps_clean_documents(spark):
    item = BENCHMARK_ITEMS[1]
    prefix = f"😀  {generate_text(10, 70_000)}\n"
    edited = "".join("x" if i % 15 == 7 else char for i, char in enumerate(item))
    contaminated_rows = [
        (1, prefix + item),
        (2, item.upper().replace(" ", "!!\n")),
        (3, f"{generate_text(11, 30)} {edited} {generate_text(12, 30)}"),
        (4, f"{generate_text(13, 30)} {item[50:130]}"),
        (None, f"«{BENCHMARK_ITEMS[2]}»"),
        (5, BENCHMARK_ITEMS[5]),
    ]
    clean_rows = [
        (6, item[:40]),
        (7, item[40:80]),
        (8, f"th {BENCHMARK_ITEMS[5]}"),
        *make_edge_case_rows(),
    ]
    docs_df = make_corpus(spark, contaminated_rows + clean_rows).coalesce(1)
    flagged_rows = flag_contaminated(docs_df, make_benchmark(spark)).collect()
    assert_same_rows(
        [row[:2] for row in flagged_rows if row.contaminated], contaminated_rows
    )
    assert len(flagged_rows) == len(
        contaminated_rows + clean_rows
    ) and preserves_colliding_columns(flagged_rows)
    (passages,) = [row.passages for row in flagged_rows if row.doc_id == 1]
    assert passages == [(1, len(prefix), len(prefix + item), 0)]
    assert_same_rows(
        decontaminate(docs_df, make_benchmark(spark)), make_corpus(spark, clean_rows)
    )
    multi_block_df = find_passages(docs_df, make_benchmark(spark), block_windows=10)
    assert_same_rows(
        multi_block_df.collect(),
        find_passages(docs_df, make_benchmark(spark)).collect(),
    )


def test_detects_every_thirteen_word_excerpt(spark):
    rng, items, excerpts = random.Random(5), {}, []
    for word_length in range(1, 6):
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=word_length)) for _ in range(40)
        ]
        items[word_length] = " ".join(words)
        excerpts += [(word_length, " ".join(words[i : i + 13])) for i in range(28)]
    docs_df = make_corpus(
        spark, [(n, f"zzz {text} zzz") for n, (_, text) in enumerate(excerpts)]
    )
    matches_df = find_passages(docs_df, make_benchmark(spark, items)).select(
        "document.doc_id", "item_id"
    )
    assert_same_rows(
        matches_df, [(n, item_id) for n, (item_id, _) in enumerate(excerpts)]
    )


def test_short_items_match_whole_words_and_very_short_items_match_whole_lines(spark):
    texts = [
        "ou THIN, ster ed",
        "thin stern",
        "thin stor",
        "ou\n- An er!\nth",
        "an er th",
        "an\ner",
    ]
    docs_df = make_corpus(spark, list(enumerate(texts)))
    matches_df = find_passages(
        docs_df, make_benchmark(spark, {1: "Thin ster?", 2: "an er"})
    )
    spans_df = matches_df.select("document.doc_id", "item_id", "start", "end", "edits")
    assert_same_rows(spans_df, [(0, 1, 3, 13, 0), (3, 2, 5, 10, 0)])


def test_multi_block_benchmark_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = {item_id: generate_text(item_id, 30) for item_id in range(6)}
    docs_df = make_corpus(spark, list(items.items())).select("doc_id", "text")
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    matches_df = find_passages(
        instrumented_df, make_benchmark(spark, items), block_windows=16
    )
    assert_same_rows(
        matches_df.select("document.doc_id", "item_id"), [(n, n) for n in items]
    )
    assert rows_read.value == len(items)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        decontaminate(
            make_corpus(spark, [(1, BENCHMARK_ITEMS[1])]), make_benchmark(spark, {})
        ).count()
        == 1
    )
    assert flag_contaminated(make_corpus(spark, []), make_benchmark(spark)).isEmpty()
