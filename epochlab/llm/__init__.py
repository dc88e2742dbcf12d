"""Prepare a text corpus for training a language model: filter, deduplicate, mix and tokenize.

Operators take DataFrames with ``doc_id`` and ``text`` columns. The jobs in ``queries`` apply
them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
