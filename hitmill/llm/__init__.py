"""Prepare a corpus for training language models: filter, deduplicate, decontaminate and mix.

Operators take and return DataFrames. Documents have a bigint ``doc_id`` and a ``text`` column.
Operators that add columns overwrite input columns of the same name and pass the rest through.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
