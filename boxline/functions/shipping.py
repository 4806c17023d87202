"""Make boxline's Python UDF code available to executors.

Functions passed to ``applyInPandas`` and pandas UDFs are pickled by
reference to their module by default, which requires the package to be
installed on every executor.  Registering the package for pickling by value
sends the code with each task instead, so a job runs on a cluster where
only PySpark, NumPy and pandas are installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Register the boxline package for by-value pickling (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["boxline"])
        _done = True
