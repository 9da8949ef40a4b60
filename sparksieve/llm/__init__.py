"""Operators that turn a corpus into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
