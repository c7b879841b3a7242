"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column, and reads only
the columns named in its docstring. Null text is treated as empty, and empty input gives empty
output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
