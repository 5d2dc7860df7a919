"""KPIs, data quality checks, streaming jobs and models for a vehicle-rental business, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
