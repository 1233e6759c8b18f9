"""Operators that turn a text corpus into training data: filtering, deduplicating, mixing and tokenizing.

Each operator reads only its documented input columns, such as ``doc_id`` and ``text``, and ignores all others
regardless of name. Empty input produces an empty result with the usual output schema. Nothing else in Tallyhouse
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
