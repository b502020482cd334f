"""Text corpus preparation for training: cleaning, deduplication, tokenization and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its
docstring says otherwise:

* null text is treated as empty, and texts are never truncated;
* each input row produces one output row, even if its ``doc_id`` is null or duplicated;
* documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text;
* an empty input produces an empty result with the same columns;
* extra columns are ignored, regardless of their names.

``queries`` applies each operator to the tables in a data directory. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
