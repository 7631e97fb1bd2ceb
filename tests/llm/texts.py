"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import random

from pyspark.sql import functions as F

from starledger.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "th er an in st ou wh ing ed nt".split(),
    "south": "ci ón ar os ue ñ ez ll ra do".split(),
    "east": "ко ра ни ст во ли ен ть пр ча".split(),
}

# Column names that collide with the operators' internal temporary columns.
COLLIDING_COLUMNS = "row document key line group words fingerprint leader rate draw found cut a.b".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, short and very long texts, duplicates and null IDs."""
    duplicate_row = (905, generate_text(905, 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "Ünï 😀\u00a0x"),
        (904, generate_text(904, 70_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(906, 60)),
        (None, generate_text(907, 60)),
    ]


def make_corpus(spark, rows):
    """Create a documents DataFrame with colliding columns added. Rows may omit trailing fields."""
    return add_colliding_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))


def add_colliding_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text`` or, with ``anywhere``, its closest substring."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
