"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and the jobs that apply
it to the ``documents``, ``benchmark``, ``labels`` and ``embeddings`` tables of a folder.

Functions of this package travel to the executors by value, so these need the public libraries
that the functions use but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
