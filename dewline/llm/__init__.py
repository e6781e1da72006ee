"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its Python task code is pickled by value, so
executors need NumPy, PyArrow and the tokenizer libraries installed, but not dewline.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
