"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text
is treated as empty, duplicate rows and rows with null IDs each count separately, extra columns are
ignored by reports and passed through by filters, and empty input produces empty output.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers with each task, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
