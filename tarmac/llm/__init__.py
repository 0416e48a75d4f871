"""Corpus preprocessing for language-model training: filtering, deduplication, archiving, sharding and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped. Rows that share an id are treated as one document, using ``max(text)``.
- Other columns are ignored, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
