"""Operators that turn a corpus of ``(doc_id, text)`` rows into language-model training data.

Unless documented otherwise, an operator treats null text as empty, returns one result per input row
(even if its id is null or duplicated), and returns no rows for an empty table.
Operators that report on documents return ``doc_id`` and their own columns and ignore all others.
Operators that filter or rewrite documents preserve the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
