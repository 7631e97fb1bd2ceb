"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from starledger.llm.near_duplicates import (
    document_groups,
    drop_near_duplicates,
    link_similar_fingerprints,
)
from starledger.operators.frames import create_literal_df
from tests.llm.texts import (
    make_corpus,
    preserves_colliding_columns,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def cluster_by_brute_force(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "radius, cell_size, tile_size", [(2, 4096, 1024), (2, 40, 5), (5, 99, 30)]
)
def test_tiled_comparison_matches_brute_force_clusters(
    spark, radius, cell_size, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        base = rng.choice([fingerprints[2], rng.choice(fingerprints), fingerprints[-1]])
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(
        link_similar_fingerprints(fingerprints_df, radius, cell_size, tile_size)
    )
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, radius
    )


def test_labels_clusters_by_min_doc_id_and_keeps_only_that_document(
    any_scale, tmp_path
):
    text = generate_text(1, 1500)
    rows = [(50 - n, f"{text} {generate_text(n, n)}") for n in range(12)]
    rows += [
        (1, "Two\tWords"),
        (2, "two words "),
        (3, "É"),
        (4, "é"),
        (None, text),
        *make_edge_case_rows(),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    clusters = cluster_by_brute_force(set(fingerprints), 2)
    representatives = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: pair[0][0] or 10**6
    ):
        representatives.setdefault(clusters[fingerprint], row)

    make_corpus(any_scale, rows).write.parquet(str(tmp_path / "documents"))
    assert len(representatives) < len(clusters)
    assert_same_rows(
        document_groups(any_scale, tmp_path),
        [
            (row[0], f"{fingerprint:016x}", representatives[clusters[fingerprint]][0])
            for row, fingerprint in zip(rows, fingerprints)
        ],
    )
    deduplicated_rows = drop_near_duplicates(make_corpus(any_scale, rows)).collect()
    assert_same_rows([row[:2] for row in deduplicated_rows], representatives.values())
    assert preserves_colliding_columns(deduplicated_rows)
