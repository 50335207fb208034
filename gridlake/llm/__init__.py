"""Operators that turn a crawled corpus into training data for language models.

Every operator reads `doc_id` and `text` from its input and ignores unused columns, regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
