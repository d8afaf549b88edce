"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its Python functions are pickled by value, so
executors need its dependencies installed but not the library itself.

Operators never truncate text, regardless of length. Unless documented otherwise, rows with a null
id are processed normally and the id stays null.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
