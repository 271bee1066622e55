"""NumPy and Arrow kernels that run inside tasks, on rows that Spark has partitioned and sorted.

The kernels are pickled by value, so executors need their dependencies but not this package. For this
to work, these modules must not import anything from Siltline except each other and ``siltline.tasks``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
