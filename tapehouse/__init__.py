"""Exchange market data on Spark: symbol universes, candle history, live ticks and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package does not have
# to be installed on the executors. They must import their dependencies by name:
# referencing "module.name" would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
