"""Text corpus preparation for language model training: filter, deduplicate, encode and store.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. ``queries`` runs each
operator on a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
