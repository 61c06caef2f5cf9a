"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or web pages:
main-text extraction, secret scans, fingerprints, repeated passages, BPE
tokens, near-duplicate groups, personal data, WARC archives, quality rules,
source mixing, hard negatives, training sequences and vector clusters.
``queries`` applies them to the tables of a data folder.

Task functions of this package are sent to the executors by value, so the
package itself need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
