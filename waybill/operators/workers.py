"""Serialisation support for operators that run Python code on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
