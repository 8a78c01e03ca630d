"""Urban-mobility feeds on Spark: from raw JSON messages to map-ready tables and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers used in Python tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
