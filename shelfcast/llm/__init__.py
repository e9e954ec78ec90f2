"""Preparation of text corpora for language-model training: quality, personal data, secrets, duplicates, token counts, mixing."""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with their tasks, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
