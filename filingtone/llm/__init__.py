"""Operators that prepare a text corpus for training language models. The rest of the library doesn't use them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
