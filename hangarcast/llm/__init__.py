"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
