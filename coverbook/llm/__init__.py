"""Operators that prepare text, URL and embedding corpora for training language models.

Each operator either adds columns to its input DataFrame, overwriting any with the same name, or
builds a new DataFrame from the specified columns only. Other columns never affect the result.
Intermediate results are stored as Parquet under ``spark.checkpoint.dir``, and all sampling is
hash-based, so a task retried after an executor failure produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
