"""Preparation of text corpora for training: deduplication, filtering, audit, sharding and packing.

Every module here reads a table of documents (an id column and a text column)
and returns a table keyed by that id.  ``jobs`` holds the named jobs over a
folder of landed tables.

Functions of this package that run inside tasks are sent to the executors by
value, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
