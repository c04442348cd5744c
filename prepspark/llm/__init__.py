"""Prepare text corpora for language-model training: filter, deduplicate, redact, score, tokenise and pack.

Per-row operators are column functions, so they work on any table and leave its other columns unchanged.
Cross-row operators take the names of the id and text columns and ignore all others.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code in task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
