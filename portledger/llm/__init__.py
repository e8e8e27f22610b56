"""LLM training data preparation: text extraction, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it is shipped with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
