"""Text corpus preparation for language model training: filtering, deduplication, privacy, mixing and tokenization.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. The rest of the library does
not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
