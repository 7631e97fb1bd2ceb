"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators that return documents pass
any other columns through, except that an output column overwrites an input column of the same
name. Texts are never truncated, and empty input produces empty output. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
