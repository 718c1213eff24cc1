"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, scan, tokenize and pack documents, and search embeddings. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party dependencies, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
