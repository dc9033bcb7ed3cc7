"""Preparing text corpora: deduplication, filtering, scanning, mixing and archiving."""

import sys

from pyspark import cloudpickle

# Functions that run inside Python tasks travel with the tasks, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
