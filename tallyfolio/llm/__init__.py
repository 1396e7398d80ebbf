"""Prepare a text corpus for language model training: cleaning, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; some also require ``source`` or ``lang``.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
