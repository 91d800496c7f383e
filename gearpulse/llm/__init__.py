"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``; both are nullable
and may contain duplicates. Extra columns may have any name. When an operator passes them through,
its output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
