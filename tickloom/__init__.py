"""Process raw foreign-exchange quote feeds into bars, curves and reports with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
