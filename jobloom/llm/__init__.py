"""Operators that prepare text for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- unreferenced input columns are ignored, so their names cannot collide with the operator's own columns;
- empty input produces an empty result with the usual schema.

Intermediate tables are written to the directory set by ``spark.checkpoint.dir``.
"""

from pyspark import cloudpickle

import jobloom

# Pickle the code by value so that executors only need this library's dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(jobloom)
