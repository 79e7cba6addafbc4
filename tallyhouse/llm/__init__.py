"""Filter, deduplicate, tokenize and shard a text corpus for language model training.

Operators that add columns overwrite existing columns of the same name and preserve all others. They never
truncate input text, and return an empty result for an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
