"""Contract analytics on Apache Spark: from raw files to risk reports and cited answers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
