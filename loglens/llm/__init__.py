"""Preparation of text for training language models: cleaning, duplicates, tokens, shards.

Functions of this package run in Python tasks. Their code is shipped with the tasks, so
executors need only numpy, pyarrow and the libraries an operator names, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
