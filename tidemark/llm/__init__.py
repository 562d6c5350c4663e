"""Operators that prepare a corpus for language model training. See this package's `README.md` for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
