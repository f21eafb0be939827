"""Build and maintain a star-schema warehouse of daily case counts with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that Python helpers are serialized with their tasks and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
