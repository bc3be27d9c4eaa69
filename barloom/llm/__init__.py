"""Operators that prepare text for training language models. The rest of the library does not depend on them.

Code that runs inside tasks is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
