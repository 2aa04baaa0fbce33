"""Prepare text corpora for language-model training: filtering, deduplication and packing.

Documents are rows with an integer `doc_id` and a `text`. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
