"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Spark handles partitioning, shuffles and joins; within each task, NumPy and Arrow process one
bounded batch at a time. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
