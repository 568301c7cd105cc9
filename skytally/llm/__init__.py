"""Text preprocessing for language model training. Nothing else in the library imports this.

Code that runs in Python tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
