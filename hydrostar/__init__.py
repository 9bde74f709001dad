"""Spark jobs for a water utility's warehouse loads, anomaly detection and reporting."""

import sys

from pyspark import cloudpickle

from hydrostar.session import build_session
from hydrostar.sources.jdbc import Database
from hydrostar.sources.store import Store

__all__ = ["Database", "Store", "build_session"]

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
