"""Operators that prepare text and vectors for training language models.

Functions that run on executors travel with their tasks, so executors need the
public packages that this one imports, but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
