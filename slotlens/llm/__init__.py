"""Operators that prepare a text corpus for training a language model. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
