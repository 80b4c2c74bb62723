"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns
every row, including duplicates. Other columns pass through regardless of name, except that an
output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
