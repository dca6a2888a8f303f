"""LLM training data preparation: cleaning, deduplication, scoring and encoding.

Operators take and return DataFrames. A corpus requires the columns ``doc_id`` (an integer) and
``text``, and may have others. ``queries`` connects each operator to a directory of tables.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import wharfline

# Pickle task code by value so the package does not have to be installed on every executor.
cloudpickle.register_pickle_by_value(wharfline)
