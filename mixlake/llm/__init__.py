"""Operators that prepare a text corpus for language model training.

They take DataFrames with ``doc_id`` and ``text`` columns and read other columns only when explicitly requested.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
