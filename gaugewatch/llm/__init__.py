"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

The operators take DataFrames with ``doc_id`` and ``text``. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
