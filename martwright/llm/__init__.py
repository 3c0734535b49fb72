"""Operators that turn web pages, documents and chat logs into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns, and its output
columns overwrite input columns of the same name. Most scan their input more than once, so
pass a materialized table rather than an expensive query.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
