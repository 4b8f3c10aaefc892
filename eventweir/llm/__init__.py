"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffles, and NumPy does the computation within each task. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
