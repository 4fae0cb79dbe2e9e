"""Operators that turn a raw text corpus into training data for language models.

See README.md in this directory for the list of operators and their shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
