"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenising.

Nothing else in the library depends on this package. Its ``README.md`` describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
