"""Corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a folder.
"""
import sys

from pyspark import cloudpickle

# Functions travel to the executors with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
