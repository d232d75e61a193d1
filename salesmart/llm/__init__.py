"""Prepare a text corpus for language model training: filtering, deduplication, scoring, packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Code that runs inside tasks is pickled by value, so executors need NumPy, PyArrow, xxhash,
zstandard and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
