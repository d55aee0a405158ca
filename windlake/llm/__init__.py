"""Operators that prepare a text corpus for training language models.

They take DataFrames with the columns `doc_id` (an integer) and `text`. Reports return `doc_id` and
their own columns, and filters preserve the input schema, so other columns may have any name.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
