"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* each input row produces one output row, and empty input produces an empty result;
* null text is treated as empty, and null IDs sort last;
* rows with the same ID and text are one document and get the same result, while rows that share
  only the ID are different documents;
* other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
