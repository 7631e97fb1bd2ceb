"""Compare pair counts from tiled matrix multiplication with a brute-force count."""

import random
from collections import Counter
from itertools import combinations

from starledger.operators import cooccurrence
from starledger.operators.frames import create_literal_df
from tests.support import assert_same_rows


def test_pair_counts_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 16)
    monkeypatch.setattr(cooccurrence, "TILE_BASKETS", 50)
    rng = random.Random(4)
    items = range(-5, 65)
    baskets = [
        list(items),
        [3],
        *(rng.choices(items, k=rng.randrange(8)) for _ in range(300)),
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += [(0, None), (None, 1), (None, 2)]
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    df = create_literal_df(spark, rows, "basket int, item int")
    assert_same_rows(
        cooccurrence.count_item_pairs(df, "basket", "item"),
        [(*pair, count) for pair, count in expected.items()],
    )
