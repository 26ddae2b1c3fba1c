"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is
treated as empty. Operators that add columns overwrite input columns of the same name and pass all
others through. Each operator documents how it handles null IDs and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
