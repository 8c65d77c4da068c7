"""Operators for preparing language-model training data: text fingerprints,
page text extraction, exact vector search, sequence packing, near-duplicate
detection, sharding, quality and language filters, personal-data redaction and
sampled segmentations. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need
# the third-party libraries but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
