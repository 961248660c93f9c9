"""Ship the Python code of Arrow stages with the tasks that run it.

Functions passed to ``mapInPandas`` are pickled on the driver.  By default a function from an
importable module is pickled by reference, and executors would need this package installed.
Registering the few modules whose code runs inside tasks makes Spark send that code by value,
so the library works on a cluster where only the driver has it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
