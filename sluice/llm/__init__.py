"""Operations that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
