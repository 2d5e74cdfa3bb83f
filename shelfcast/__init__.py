"""Stock and demand analytics on Apache Spark.

Given a product catalogue and a sales ledger, or a grocery stock export, the library cleans the data, classifies
products, forecasts demand and recommends how much to reorder and when.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
