"""Readers and writers for the input tables, landed files and stored results."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that file-writing tasks don't need it installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
