"""Transform land registry delivery files into a relational model of property sales with derived metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so executors only need
# NumPy, pandas and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
