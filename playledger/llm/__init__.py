"""Operators that turn web pages, documents and chats into language-model training data.

Operators that add columns preserve the input columns, overwriting any that share a name with an
output column. Given empty input, every operator returns an empty DataFrame with its usual schema.
Intermediate results are written to the session's shared checkpoint directory, so losing an
executor only requires retrying the tasks it was running.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
