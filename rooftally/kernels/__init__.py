"""The few routines that run in Python inside tasks, each on a piece of bounded size.

They use only the standard library, numpy and Arrow and travel to the executors with the task, so a cluster needs
this package only where a job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
