"""Operators that turn raw pages and documents into training data for language models.

The rest of the library does not import this package. See the package's ``README.md`` for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
