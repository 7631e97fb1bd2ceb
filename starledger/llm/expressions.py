"""Column expressions for text. All run in the JVM, in time roughly linear in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark would otherwise re-evaluate it at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def map_ngrams(
    words: Column, n: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(ngram, position)`` to each space-joined n-gram of ``n`` words."""

    def transform_words(bound_words: Column) -> Column:
        def apply_to_ngram(first_word: Column, position: Column) -> Column:
            next_words = (
                F.get(bound_words, position + offset) for offset in range(1, n)
            )
            return func(F.concat_ws(" ", first_word, *next_words), position)

        first_words = F.slice(
            bound_words, 1, F.greatest(F.size(bound_words) - (n - 1), F.lit(0))
        )
        return F.transform(first_words, apply_to_ngram)

    return let(words, transform_words)
