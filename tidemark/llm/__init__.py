"""Prepare text corpora for training language models: extract, filter, deduplicate, mix, tokenize and store."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
