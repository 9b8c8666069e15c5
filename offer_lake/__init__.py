"""offer_lake: a Spark-native lake for captured job-offer searches.

Captured search exchanges flow through a partitioned JSON landing tree, an
idempotently loaded bronze table and a typed, deduplicated silver table, and
from there into gold tables about technologies, pay, places, keyword overlap
and data quality.  Every step is a DataFrame-to-DataFrame function, so the
work is planned by Catalyst and spread by Spark.
"""

import sys

from pyspark import cloudpickle

# The few Python helpers (pandas UDFs, file writers) are shipped to the
# executors by value, so workers need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
