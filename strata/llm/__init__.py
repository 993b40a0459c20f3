"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. Per-text work runs in Arrow batches
inside Spark tasks; whatever compares texts with each other is a Spark shuffle.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
