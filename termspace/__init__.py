"""Term matrices and low-rank factorizations of very large text collections, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the small NumPy routines are serialized with each task and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
