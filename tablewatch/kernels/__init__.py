"""The few helpers that run in Python inside tasks, on Arrow batches.

They are sent to the executors with the task, so the library need not be installed there. For that reason they
import nothing from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
