"""Text corpus preparation for language model training: extract, filter, deduplicate, mix, shard.

Operators take a DataFrame of documents and return its rows with result columns added. An input
column with the same name as a result column is replaced; all others pass through. Functions that
only drop, repeat or rewrite rows return exactly the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
