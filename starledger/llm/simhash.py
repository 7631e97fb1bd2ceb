"""SimHash fingerprints of hash arrays, using only built-in DataFrame functions.

Set bits are tallied in small counters packed into 64-bit integers (SWAR), so a single addition
updates the counts for several bit positions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.expressions import let

# Flipping the sign bit during addition lets the highest counter fill without a signed overflow.
SIGN_BIT = -(2**63)


def simhash(hashes: Column) -> Column:
    """Return a 64-bit SimHash of the bits set in over half the hashes, or 0 for an empty array."""

    def majority_vote(bound_hashes: Column, width: int) -> Column:
        def sum_counters(bit: int) -> Column:
            sums = F.aggregate(
                bound_hashes,
                F.lit(SIGN_BIT),
                lambda acc, x: acc + _unpack_to_counters(x, width, bit),
            )
            return sums.bitwiseXOR(SIGN_BIT)

        return _majority_bits(
            [sum_counters(bit) for bit in range(width)], F.size(bound_hashes)
        )

    def vote_with_min_width(bound_hashes: Column) -> Column:
        count = F.size(bound_hashes)
        narrow_cases = F.when(count < 2**8, majority_vote(bound_hashes, 8)).when(
            count < 2**16, majority_vote(bound_hashes, 16)
        )
        return narrow_cases.otherwise(majority_vote(bound_hashes, 32))

    return let(hashes, vote_with_min_width)


def simhash_rows(df: DataFrame, keys: Sequence[str], hashes: Column) -> DataFrame:
    """Return each row's ``keys``, which must be unique, and its ``simhash`` as ``fingerprint``.

    Spark interprets higher-order array functions but generates code for aggregates, so the hashes
    are exploded and summed. Map-side aggregation shuffles only one row of counters per input row.
    An array too long for those counters is replaced by a single-element array of its fingerprint,
    which the majority vote leaves unchanged.
    """

    def fit_to_counters(bound_hashes: Column) -> Column:
        return F.when(
            F.size(bound_hashes).between(1, 2**7 - 1), bound_hashes
        ).otherwise(F.array(simhash(bound_hashes)))

    exploded = df.select(*keys, let(hashes, fit_to_counters).alias("_hashes")).select(
        *keys, F.explode_outer("_hashes").alias("_hash")
    )
    totals = [F.sum(_unpack_to_counters(F.col("_hash"), 8, bit)) for bit in range(8)]
    return exploded.groupBy(*keys).agg(
        _majority_bits(totals, F.count("*")).alias("fingerprint")
    )


def block_masks(num_blocks: int) -> list[int]:
    """Assign fingerprint bits to blocks round-robin and return a signed 64-bit mask per block."""
    masks = (
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _packed_ones(width: int) -> int:
    """Return an integer with every ``width``-bit counter set to one."""
    return sum(1 << bit for bit in range(0, 64, width))


def _unpack_to_counters(hash_value: Column, width: int, bit: int) -> Column:
    """Extract every ``width``-th bit of a hash, starting at ``bit``, into its own counter."""
    return F.shiftright(hash_value, bit).bitwiseAND(_packed_ones(width))


def _majority_bits(totals: Sequence[Column], count: Column) -> Column:
    """Bias each counter so that a majority sets its top bit, then combine those bits."""
    width = len(totals)
    bias = (2 ** (width - 1) - 1 - F.shiftright(count, 1)).cast("long") * _packed_ones(
        width
    )

    def extract_majority(bit: int) -> Column:
        biased = (totals[bit].bitwiseXOR(SIGN_BIT) + bias).bitwiseXOR(SIGN_BIT)
        return F.shiftleft(
            F.shiftrightunsigned(biased, width - 1).bitwiseAND(_packed_ones(width)), bit
        )

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(extract_majority, range(width))
    )
