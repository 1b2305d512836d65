"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
