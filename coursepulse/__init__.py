"""Load, validate, clean and analyse the weekly activity logs of a learning portal on Spark."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
