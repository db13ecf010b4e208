"""Screening of large, heavily imbalanced application tables on Spark.

The layers, from the bottom up: ``functions`` (column expressions), ``sources`` (file, table and
model I/O), ``operators`` (DataFrame transformations), ``models`` (training and validation),
``plans`` and ``streaming`` (end-to-end jobs) and ``queries`` (predefined queries over a directory
of tables).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
