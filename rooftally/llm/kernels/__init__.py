"""The numpy and Arrow routines that the operators run inside tasks, each on a piece of bounded size.

They import nothing from the rest of the library and travel to the executors with the task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
