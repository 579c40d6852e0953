"""Validated batch ingestion of gene-expression experiments on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's task helpers by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
