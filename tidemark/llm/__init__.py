"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Helpers that run inside Python
tasks are shipped with the job, so executors need no installed copy of them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
