"""Text corpus preprocessing for LLM training. Nothing else in the library depends on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
