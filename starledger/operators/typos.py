"""Blocking keys shared by strings that differ by one deleted, inserted, replaced or moved character."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_text(text: Column) -> Column:
    """Hash a string as the XOR of the hashes of its (position, character) pairs."""
    char_hashes = F.transform(
        F.split(text, ""), lambda char, pos: F.xxhash64(pos, char)
    )
    return F.aggregate(
        char_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )


def build_typo_blocking_keys(df: DataFrame, id_column: str, text: Column) -> DataFrame:
    """Return a blocking ``key`` for each ID's full text and for every single-character deletion.

    ``df`` must have one row per ``id_column``. Characters before the deletion keep their positions
    and those after it shift left by one, so prefix and suffix XORs give all keys without building
    the shortened strings.
    """
    chars = F.array_append(F.split(text, ""), F.lit(None).cast("string"))
    pos = F.col("at")
    char = F.col("letter")
    zero = F.lit(0).cast("long")
    char_hash, shifted_hash = (
        F.when(char.isNotNull(), F.xxhash64(pos - shift, char)) for shift in (0, 1)
    )

    def xor_preceding(value: Column, order: Column) -> Column:
        window = Window.partitionBy(id_column).orderBy(order)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.bit_xor(value).over(preceding_rows), zero)

    blocking_key = xor_preceding(char_hash, pos.asc()).bitwiseXOR(
        xor_preceding(shifted_hash, pos.desc())
    )
    exploded_df = df.select(id_column, F.posexplode(chars).alias("at", "letter"))
    return exploded_df.select(id_column, blocking_key.alias("key"))
