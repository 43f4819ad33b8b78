"""Operators for preparing text corpora: filtering, deduplication, tagging and mixing."""

import sys

from pyspark import cloudpickle

# Ship this package's functions to executors by value; they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
