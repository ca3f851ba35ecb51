"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors. This only works if task
# closures capture plain values, not objects whose methods reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
