"""Transformations that turn a raw text corpus into training data for language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
