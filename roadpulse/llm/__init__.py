"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Operators read only their documented columns. When an operator returns its input rows, extra columns pass through,
and any input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
