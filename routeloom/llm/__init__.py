"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. :mod:`routeloom.llm.jobs` applies each of them to the tables in a data
folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
