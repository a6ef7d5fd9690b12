"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. See `README.md` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
