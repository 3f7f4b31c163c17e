"""Operators that turn crawled pages and documents into training data for language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers by value with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
