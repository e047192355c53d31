"""Text preprocessing for LLM training: filtering, deduplication, tokenization and data layout.

Operators take and return DataFrames. Unless documented otherwise, an operator preserves all input
rows and columns and adds its own columns, overwriting any input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
