"""Intensive-care cohort analytics and batch model evaluation on Spark.

``functions`` build column expressions, ``operators`` transform DataFrames, ``sources`` read and
write files, ``models`` call language, image and speech models, and ``plans`` and ``streaming``
compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
