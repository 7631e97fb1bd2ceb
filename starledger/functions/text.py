"""Text normalisation."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their ASCII base letters.
BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in ascii_lowercase
}


def trim_and_lower_ascii(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def normalise_alphanumeric(column: str) -> Column:
    """Lowercase and strip accents, spaces and punctuation; return null if the result is empty."""
    unaccented = F.translate(
        F.lower(column), "".join(BASE_LETTERS), "".join(BASE_LETTERS.values())
    )
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))
