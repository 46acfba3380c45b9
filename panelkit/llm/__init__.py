"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``queries`` applies them to a folder of tables. Functions that run inside
tasks are pickled by value, so executors need the third-party packages but no
copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
