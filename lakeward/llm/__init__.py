"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
  Operators that build a new table read only their documented input columns.
- Row-wise operators keep every row regardless of its id. Cross-document operators drop rows with
  a null id, since their results could not reference those rows.

See the README in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
