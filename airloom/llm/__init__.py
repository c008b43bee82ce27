"""Text corpus preprocessing for language model training.

Filtering      ``quality`` (with ``decision_list``), ``secret_scan``, ``lm_scoring`` (with ``context_tree``)
Deduplication  ``near_duplicates`` (with ``alignment``), ``embedding_duplicates`` (with ``lattice``), via ``candidates``
Tokenization   ``bpe``, ``packing`` (with ``bin_search``), ``token_counts``, ``chat``
Web crawls     ``warc``, ``capture_index``

``queries`` applies these operators to a directory of tables. A column added by an operator overwrites any
input column of the same name. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
