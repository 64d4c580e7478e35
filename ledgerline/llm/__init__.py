"""Transformations that prepare a text corpus for language model training.

Input documents are rows with a `text` column, plus a `doc_id` where the output needs to identify them. Entry points
are in `jobs`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
