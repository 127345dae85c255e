"""Word counts, page classifiers and movie recommenders on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so executors don't need it installed. They still need NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
