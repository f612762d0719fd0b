"""Operators that prepare text and embeddings for training language models.

Each module holds one operator on DataFrames with its own column-name
arguments; ``queries`` applies them to a folder of tables. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so that only its
# dependencies (numpy, Arrow, the tokenizer libraries) need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
