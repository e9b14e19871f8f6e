"""Operators that prepare text for training language models: filtering, deduplication, extraction, mixing, formatting.

Every operator takes DataFrames and column names, and returns a DataFrame.
``queries`` applies each of them to the tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
