"""Text corpus preparation for LLM training: filtering, deduplication, scoring, formatting and packing.

Operators read the columns they need by name (`doc_id` and `text` for documents) and ignore all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
