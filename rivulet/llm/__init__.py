"""Operators for preparing training text: cleaning, deduplication, mixing, scoring, sharding.

Functions that run inside Python workers travel with their task, so executors need
Spark, numpy and pyarrow but no copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
