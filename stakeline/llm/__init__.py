"""Prepare text corpora for language model training: filtering, deduplication, auditing, mixing and packing.

Every text operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and reads no other column
unless documented; extra columns may have any name. Ids may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
