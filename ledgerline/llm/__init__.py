"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with a `text` column, plus a `doc_id` if documents are compared
or labelled. Unless documented otherwise, it returns every input row, including duplicates, with
its output columns added. These overwrite input columns of the same name; all other columns pass
through unchanged. Null text is treated as empty, text is never truncated, and an empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
