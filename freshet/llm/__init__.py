"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is
treated as empty, rows with null or duplicate IDs are processed as ordinary documents, and extra columns are ignored
regardless of their names. Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
