"""tessella: array analytics and neural-network scoring and training over Spark tables.

Vectors, matrices, images and series are stored as DataFrames (row layout: one
array per record; cell layout: one row per element with explicit coordinates).
Every operator is a DataFrame-to-DataFrame function that runs on the executors.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (pandas UDFs, mapInPandas kernels) are
# serialized with the library code they call, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
