"""Shipping Python task code to executors.

Functions that run inside Spark tasks (``mapInPandas``, ``applyInPandas``)
are pickled by reference to their module, which then has to be importable on
every executor.  Registering the module for pickling by value sends the
function and the module-level values it uses with the task instead, so a job
runs on a cluster where only PySpark, pandas and pyarrow are installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
