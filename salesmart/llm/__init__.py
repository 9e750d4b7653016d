"""Preparing text corpora for language-model training: quality rules, near
duplicates, shared passages, benchmark leaks, personal data, source mixing,
sharding, token counts, web archives and main-text extraction."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
