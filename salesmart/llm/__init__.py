"""Text corpus preprocessing for language-model training.

====================  ==========================================================================
``language``          labels words and documents with a conditional random field
``quality``           ranks documents with a Bradley-Terry model and filters by quantile
``near_duplicates``   clusters similar documents by SetSketch registers, verified on full sets
``repeats``           removes repeated passages, found by external induced suffix sorting
``fingerprints``      computes context-triggered piecewise hashes and their similarity
``decontamination``   finds benchmark passages with spaced seeds, using only SQL functions
``secret_scan``       finds and redacts credentials by pattern and by assignment
``licenses``          identifies licence notices by conditional compression
``chat``              validates and formats conversations, using only SQL functions
``bpe``               byte-pair encoding by dynamic programming over prefixes, and decoding
``queries``           applies the operators to the tables in a data directory
====================  ==========================================================================

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns preserve
the input columns, overwriting any with the same name as an output. Operators that return a new
table ignore all other columns. Empty input gives an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
