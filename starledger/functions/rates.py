"""Internal rate of return (IRR), solved numerically with NumPy as it has no closed form."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST_RATE, HIGHEST_RATE = -0.9, 10.0

# Enough iterations to narrow the search interval to 1e-10.
BISECTION_ITERATIONS = 37


def internal_rate_of_return(flows: Column) -> Column:
    """Solve for the annual rate at which cash flows compounded to a common end date sum to zero.

    ``flows`` is an array of structs with a non-zero ``amount`` and the ``years`` until the end
    date. The result is null unless the sum has opposite signs at the lowest and highest rate.
    """
    return F.arrow_udf(_bisect, "double")(flows)


def _bisect(flows: pa.Array) -> pa.Array:
    """Solve the IRR for every row in a batch using vectorised bisection."""
    flat_flows = flows.flatten()
    row_indices = flows.value_parent_indices().to_numpy()
    amounts = flat_flows.field("amount").to_numpy()
    years = flat_flows.field("years").to_numpy()
    max_years = np.full(len(flows), -np.inf)
    min_years = np.full(len(flows), np.inf)
    np.maximum.at(max_years, row_indices, years)
    np.minimum.at(min_years, row_indices, years)

    def future_value_sign(rates: np.ndarray) -> np.ndarray:
        # Dividing by the largest growth factor preserves the sign and prevents overflow.
        relative_years = years - np.where(rates > 0, max_years, min_years)[row_indices]
        future_values = amounts * np.exp(np.log1p(rates)[row_indices] * relative_years)
        return np.sign(np.bincount(row_indices, future_values, minlength=len(flows)))

    low = np.full(len(flows), LOWEST_RATE)
    high = np.full(len(flows), HIGHEST_RATE)
    low_sign = future_value_sign(low)
    has_root = low_sign * future_value_sign(high) < 0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        is_root_above = future_value_sign(mid) == low_sign
        low = np.where(is_root_above, mid, low)
        high = np.where(is_root_above, high, mid)
    return pa.array((low + high) / 2, mask=~has_root)
