"""Spark ingestion, data marts and analytics for ranked 5v5 matches."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy helpers with their tasks so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
