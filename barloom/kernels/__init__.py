"""Small NumPy kernels that run inside tasks, on data that Spark has already partitioned, shuffled and sorted.

They import nothing else from the library and are pickled by value with each task, so executors need only NumPy
and PyArrow, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
