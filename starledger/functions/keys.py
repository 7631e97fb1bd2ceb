"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash input format. Changing either value invalidates keys already stored in warehouses.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Hash business key columns into 32 hex characters; the result is never null.

    The key is deterministic, so it is stable across builds without a shared sequence. Use only
    integer, date and string columns: other types have no stable string representation.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_TOKEN)) for name in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
