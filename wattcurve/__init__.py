"""Day-ahead power market analytics on Spark: from raw feed points to trading signals."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
