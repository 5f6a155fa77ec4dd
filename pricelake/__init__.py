"""Collect, clean, store and analyse daily commodity prices on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
