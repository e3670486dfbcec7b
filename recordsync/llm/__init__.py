"""Operators that prepare text corpora for training language models.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignore other
columns unless documented otherwise. Null text is treated as empty. A word is a sequence of
characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
