"""Text corpus preparation for language model training: extract, filter, deduplicate, score, mix.

Each operator is a function from DataFrames to a DataFrame; `jobs` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
