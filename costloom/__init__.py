"""Cloud cost analytics, next-hour cost forecasting and forecast monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package
# only has to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
