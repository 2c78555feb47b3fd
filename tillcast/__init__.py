"""tillcast: retail demand analytics on Spark.

Daily store sales, store-by-article unit sales, an outlet master and a weather
feed go in; demand reports, leakage-safe feature tables, statistical tests,
tree models with exact attributions, recursive forecasts and procurement
tables come out. Every job is a Spark DataFrame plan; Python runs on executors
only where a value depends on earlier predictions or on a tree's structure.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas UDFs, grouped and batched maps) are shipped
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
