"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to the tables of a folder. Rows go through Spark from start to end: tasks
handle batches of documents with numpy or Python, Spark partitions, shuffles
and stores everything between them.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
