"""Card-fraud model training, scoring and monitoring on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its code ships with each task; executors need only third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
