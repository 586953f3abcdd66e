"""The array code that runs inside tasks, on blocks of bounded size.

It is sent to the executors with the task, so the library need not be installed there. For that reason it imports
nothing from outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
