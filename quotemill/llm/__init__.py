"""Prepare a text corpus for language model training: extract, score, filter, deduplicate, redact and pack.

All operators take a DataFrame of documents with `doc_id` and `text` columns, and follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- A document is keyed by its ID and text together, so null and duplicate IDs are safe. Rows with the same
  ID and text each get the same result.
- Operators read only the columns they specify. Reports omit other columns, and filters pass them through
  unchanged, regardless of their names.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
