"""Multi-touch marketing attribution on PySpark.

The library builds customer journeys from ad and web events, attributes each conversion to its
contributing channels by Shapley value, and reports on the result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the numpy helpers used in tasks are serialized with the task, and executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
