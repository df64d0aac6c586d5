"""Operators that prepare web-scale text for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the shared tables. Nothing outside this package imports it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions travel to the executors with the job, which need not have the package.
register_pickle_by_value(sys.modules[__name__])
