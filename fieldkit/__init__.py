"""fieldkit: feature engineering, corpus preparation and prediction scoring as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python UDFs of this package are shipped to executors by value, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
