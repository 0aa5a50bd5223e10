"""Build, maintain and search an address directory of e-invoicing participants on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
