"""Operators that turn crawled text into training data for language models.

Each operator takes and returns DataFrames. Operators that add columns preserve all rows and overwrite input columns
with the same names. The `query_*` functions apply an operator to a table in a source directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
