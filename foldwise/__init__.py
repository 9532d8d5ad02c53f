"""Spark jobs for rating prediction and tabular classification.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
provides generic DataFrame operators, ``models`` fits predictors, and ``plans`` and ``streaming``
compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
