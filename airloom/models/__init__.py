"""Random forest model selection, training, persistence, scoring and evaluation.

Spark partitions the work by series and model, and each series is processed with NumPy inside a task.
Network-wide forests are trained with MLlib.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
