"""Operators that prepare text corpora for LLM training. See this package's README.md for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
