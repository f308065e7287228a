"""Operators that prepare text corpora for training language models.

``toxicity``, ``url_filter`` and ``secret_scan`` classify content, ``html_extraction`` extracts text from pages,
``simhash`` and ``decontamination`` remove near-duplicates and benchmark passages, ``token_counts``, ``mixing`` and
``sharding`` assemble the training set, and ``neighbours`` runs nearest-neighbour search on embeddings. ``plans``
applies them to a directory of tables.

Operators that add columns preserve all other columns and overwrite any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
