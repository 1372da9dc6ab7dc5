"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, documents are a DataFrame with an integer ``doc_id`` and a string
``text``. Both are nullable, ids need not be unique, and other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
