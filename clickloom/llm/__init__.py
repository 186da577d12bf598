"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise,
null text is treated as empty, texts are never truncated, other columns are ignored regardless of
their names, and empty input produces empty output.

Row-level operators return a result for every row, including duplicates and rows with a null id.
Operators that compare documents first apply ``corpus.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
