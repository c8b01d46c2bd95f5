"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. It is pickled by value, so executors do not need
it installed. Functions that run in tasks must therefore not depend on the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
