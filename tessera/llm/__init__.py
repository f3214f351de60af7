"""Preparing text corpora for language models: filtering, de-duplication, tokens, archives.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` (or the columns its
docstring names), keeps all other columns as they are, and accepts NULL in any column.  A
result column replaces an input column of the same name.  ``tessera.llm.jobs`` applies the
operators to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel by value, so executors need
# the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
