"""Operators that prepare text and embeddings as training data for language models.

Operators that add columns preserve all input rows and other columns. An input column with the same
name as an output column is overwritten; no other column names can collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
