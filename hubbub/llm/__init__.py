"""Prepare a text corpus for language-model training: cleaning, deduplication, scanning, tokenisation and packing.

Nothing else in hubbub depends on this package. Its README.md describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
