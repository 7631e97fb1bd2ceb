"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file context."""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starledger.llm.arrays import to_code_points, sliding_uint64_view, map_characters

# Character class bit flags. A token is a run of the first five classes; the rest are separators.
LOWER, UPPER, DIGIT, NOT_HEX, NOT_ASCII = (1 << bit for bit in range(5))
SPACE, ASSIGNMENT, QUOTE, JOINER, OTHER = (1 << bit for bit in range(5, 10))
NUM_CHAR_CLASSES = 32

# Cue words: secret labels, secret prefixes, benign labels and words that link a label to its value.
SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential auth bearer".split()
SECRET_PREFIXES = "ghp gho glpat xoxb xoxp sk rk hf npm".split()
BENIGN_KEYWORDS = "commit checksum uuid id version order build class function".split()
LINKING_WORDS = "is was to".split()
CUE_WORD_LISTS = (SECRET_KEYWORDS, SECRET_PREFIXES, BENIGN_KEYWORDS, LINKING_WORDS)

LENGTH_BIN_EDGES = (3, 6, 9, 13, 17, 24, 32)
TRANSITION_BIN_EDGES = (2, 4, 8)

# The cardinality of each token attribute, and the feature crosses that get their own weights.
ATTRIBUTE_CARDINALITIES = {
    **dict.fromkeys(["kinds", "gap_before", "gap_after"], NUM_CHAR_CLASSES),
    **dict.fromkeys(["length", "shape", "shape_before", "shape_after"], 8),
    **dict.fromkeys(["cue", "cue_before", "cue_two_before"], len(CUE_WORD_LISTS) + 1),
    **dict.fromkeys(
        ["joined_before", "joined_after", "file_names_secret", "file_is_settings"], 2
    ),
}
FEATURE_TEMPLATES = (
    ("kinds", "length"),
    ("shape", "length"),
    ("shape", "gap_before"),
    ("shape", "gap_after"),
    ("shape", "shape_before", "joined_before"),
    ("cue", "shape_after", "joined_after"),
    ("cue_before", "gap_before"),
    ("shape", "cue_before", "cue_two_before"),
    ("shape", "file_names_secret", "file_is_settings"),
    ("joined_before",),
)
FEATURE_COUNT = sum(
    math.prod(map(ATTRIBUTE_CARDINALITIES.get, template))
    for template in FEATURE_TEMPLATES
)


class Tokens(NamedTuple):
    """The tokens of a batch of texts: source text index, offsets, first-token flag and features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_first: np.ndarray
    features: np.ndarray


def tokenise(texts: Sequence[str]) -> Tokens:
    """Split texts into alphanumeric tokens with features that never cross text boundaries."""
    code_points, text_starts = to_code_points(texts)
    char_classes = map_characters(code_points, _classify_character, np.uint16)
    boundaries = np.flatnonzero(np.diff(char_classes < NUM_CHAR_CLASSES)) + 1
    start, end = boundaries[::2], boundaries[1::2]
    token_counts = np.diff(np.searchsorted(start, text_starts), append=len(start))
    text_indices = np.repeat(np.arange(len(texts)), token_counts)
    is_first = np.diff(text_indices, prepend=-1) > 0
    is_last = np.roll(is_first, -1)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_first

    run_classes = np.bitwise_or.reduceat(
        char_classes, np.concatenate([[0], boundaries])
    )
    token_classes = run_classes[1::2]
    gap_classes = run_classes[::2]
    gap_before = np.where(is_first, SPACE, gap_classes[:-1])
    gap_after = np.where(is_last, SPACE, gap_classes[1:])
    transitions = np.cumsum(
        np.diff(char_classes & (LOWER | UPPER | DIGIT)) != 0, dtype=np.int32
    )
    shape = 2 * _bucketise(
        transitions[end - 2] - transitions[start - 1], TRANSITION_BIN_EDGES
    ) + (token_classes & DIGIT > 0)
    cue = _match_cue_words(code_points, start, end) * (token_classes & NOT_ASCII == 0)
    assignment_counts = np.bincount(
        text_indices[gap_after & ASSIGNMENT > 0], minlength=len(texts)
    )
    attributes = {
        "kinds": token_classes,
        "length": _bucketise(end - start, LENGTH_BIN_EDGES),
        "shape": shape,
        "shape_before": lag(shape),
        "shape_after": np.roll(shape, -1) * ~is_last,
        "gap_before": gap_before // NUM_CHAR_CLASSES,
        "gap_after": gap_after // NUM_CHAR_CLASSES,
        "joined_before": gap_before == JOINER,
        "joined_after": gap_after == JOINER,
        "cue": cue,
        "cue_before": lag(cue),
        "cue_two_before": lag(lag(cue)),
        "file_names_secret": np.repeat(
            np.bincount(text_indices[cue == 1], None, len(texts)) > 0, token_counts
        ),
        "file_is_settings": np.repeat(
            8 * assignment_counts > token_counts, token_counts
        ),
    }
    offset = text_starts[text_indices]
    return Tokens(
        text_indices,
        start - offset,
        end - offset,
        is_first,
        _compute_feature_indices(attributes, len(text_indices)),
    )


def _compute_feature_indices(
    attributes: dict[str, np.ndarray], num_tokens: int
) -> np.ndarray:
    features = np.zeros((len(FEATURE_TEMPLATES), num_tokens), np.int32)
    offset = 0
    for indices, template in zip(features, FEATURE_TEMPLATES):
        for attribute in template:
            indices *= ATTRIBUTE_CARDINALITIES[attribute]
            indices += attributes[attribute]
        indices += offset
        offset += math.prod(map(ATTRIBUTE_CARDINALITIES.get, template))
    return features


def _classify_character(character: str) -> int:
    if not character.isalnum():
        separators = {
            SPACE: string.whitespace,
            ASSIGNMENT: ":=",
            QUOTE: "\"'`",
            JOINER: "-_./+",
        }
        return next(
            (
                char_class
                for char_class, chars in separators.items()
                if character in chars
            ),
            OTHER,
        )
    base_class = (
        DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER
    )
    is_hex = character in string.hexdigits
    is_ascii = character.isascii()
    return base_class | NOT_HEX * (not is_hex) | NOT_ASCII * (not is_ascii)


def _match_cue_words(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of the cue list matching each token's first 8 characters, or 0."""
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    lowercased = sliding_uint64_view(code_points.astype(np.uint8) | 0x20)
    token_prefixes = lowercased[start] & masks[np.minimum(end - start, 8)]
    cue = np.zeros(len(start), np.uint8)
    for list_index, words in enumerate(CUE_WORD_LISTS, 1):
        cue_prefixes = np.array(
            [int.from_bytes(word[:8].encode(), "little") for word in words], "u8"
        )
        cue[np.isin(token_prefixes, cue_prefixes)] = list_index
    return cue


def _bucketise(values: np.ndarray, bin_edges: Sequence[int]) -> np.ndarray:
    """Return each value's bin index: the number of bin edges less than or equal to it."""
    lookup_table = np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).astype(np.uint8)
    return lookup_table.take(values, mode="clip")
