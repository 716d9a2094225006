"""Operators that turn a raw corpus into training data for language models.

Documents are rows with `doc_id` and `text`. Token IDs are packed into binary values as little-endian unsigned 32-bit
integers, which allows zero-copy reads with `numpy.frombuffer(ids, "<u4")`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
