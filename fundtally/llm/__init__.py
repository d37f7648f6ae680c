"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each input row produces one output row
(including duplicates and rows with a null id), other columns are ignored regardless of name, and
empty input produces empty output. The ``drop_*`` and ``mix`` functions preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
