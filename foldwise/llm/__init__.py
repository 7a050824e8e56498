"""Operators that turn web pages and raw documents into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. Unless
documented otherwise, an operator ignores extra columns, treats null text as empty, returns a result for every
row even if its id is null or duplicated, and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
