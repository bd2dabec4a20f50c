"""Operators that prepare text for language-model training.

Functions that run in Python workers are sent with their code, so the package need not
be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
