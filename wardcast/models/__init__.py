"""Models trained on Spark. Data stays on the executors; only parameters and metrics are collected.

Unless stated otherwise, models expect ``label`` (double) and ``features`` (array<double>) columns.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
