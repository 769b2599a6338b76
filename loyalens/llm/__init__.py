"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this package.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Unless documented otherwise,
operators treat null text as empty, pass other columns through, and overwrite any input column that has the
same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
