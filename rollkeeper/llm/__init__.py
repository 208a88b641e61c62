"""Text preprocessing for language model training: corpus filtering, deduplication, scanning and mixing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
