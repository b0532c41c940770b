"""rebound: retail purchase and return analytics on Apache Spark.

Every analytic is a function from DataFrames to a lazy DataFrame, so Catalyst can prune
columns, push filters into the Parquet scan and plan the shuffles.  Model training uses
``pyspark.ml`` pipelines; continuous ingestion uses Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few vectorised Python functions (mapInPandas, applyInPandas) are shipped to the
# executors by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
