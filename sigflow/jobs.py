"""The named batch jobs, by name, for the command line and for scripts."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sigflow.plans import (employee_jobs, feed_jobs, message_jobs, network_jobs, payment_jobs, people_jobs, sheet_jobs,
                           signal_jobs, student_jobs, text_jobs)

_MODULES = [signal_jobs, network_jobs, message_jobs, feed_jobs, people_jobs, payment_jobs, text_jobs, employee_jobs, student_jobs,
            sheet_jobs]


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public `(spark, tables_dir) -> DataFrame` function of the job modules, by function name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found
