"""Corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Nothing else in duewatch depends on this package. Its operators take plain DataFrames, mostly of
documents with a ``doc_id`` (bigint) and a ``text`` (string). All operators follow two rules:

- An operator that annotates its input preserves every row and column, overwriting any column
  with the same name as one it adds. An operator that returns a new table ignores all columns
  that it does not reference.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
