"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Most operators add result columns to the input DataFrame, replacing any existing columns with the same names.
Task code is pickled by value and shipped with the job, so executors need only the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
