"""Operators that prepare text corpora for training language models.

Tasks get the functions of this package by value, so executors need Python with the
libraries that an operator uses, but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
