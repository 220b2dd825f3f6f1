"""Prepare language model training data from a raw text corpus.

Documents are rows with ``doc_id`` and ``text`` columns. All operators treat null text as empty, return an empty result
for empty input, and ignore all other columns regardless of name. Per-document operators return
one row per input row, including rows with null or duplicate IDs. Cross-document operators first apply
:func:`tillflow.llm.corpus.with_unique_ids`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
