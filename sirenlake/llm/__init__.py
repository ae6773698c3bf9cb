"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read
``lang`` and ``source``. Unless documented otherwise, an operator

- treats null text as empty, and null in any other column as a distinct value;
- processes every text in full, without truncation;
- returns one row per input row, so duplicates are preserved and empty input produces empty output;
- passes other columns through, except that a result column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
