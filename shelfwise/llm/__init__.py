"""Preparing text corpora for language-model training: filters, deduplication, packing, sharding.

Functions of this package that run in tasks travel with the job, so that executors need only the
public libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
