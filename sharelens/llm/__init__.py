"""Operators that prepare text corpora for language-model training.

Python kernels of this package are shipped to the workers by value, so a
cluster needs no copy of the library on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
