"""Pulse and skin-conductance analytics on Apache Spark, from recorder files to fitted models."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
