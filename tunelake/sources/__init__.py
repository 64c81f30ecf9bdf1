"""Readers for the service's inputs.

Functions of this package travel to the executors by value, so these need not have it installed.
"""

import sys

from pyspark import cloudpickle

from tunelake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["read_table"]
