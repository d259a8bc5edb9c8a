"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, mix, search and tokenize. Document tables require `doc_id` and `text`,
and embedding tables require `vec_id` and `embedding`. Other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
