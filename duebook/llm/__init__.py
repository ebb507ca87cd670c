"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, and returns its rows
with result columns added. These rules apply to all operators; each documents its own edge cases.

- Null text is treated as an empty string. Texts are never truncated.
- A document is identified by its id and text, and null is a valid id. Rows that match on both are
  duplicates of one document, and all of them are retained in the result.
- Other columns pass through under any name, but are overwritten by a result column of that name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
