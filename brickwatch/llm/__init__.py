"""Operators that turn a text corpus into training data for language models.

Every operator reads the ``doc_id`` and ``text`` columns and ignores all others, regardless of
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
