"""Fitness-for-work extracts on Spark, with incremental, acknowledged delivery."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
