"""Operators that turn raw text tables into training data for language models.

Functions of the library travel to the executors with the tasks that call them, so a
cluster needs numpy, pyarrow and the other packages they use, but no copy of the library.
"""

import tripwright
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(tripwright)
