"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. See ``README.md`` in this directory for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
