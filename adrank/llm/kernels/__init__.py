"""Executor-side kernels, each operating on a bounded partition or batch of the data.

These modules import nothing else from the library and are pickled by value, so executors do not
need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
