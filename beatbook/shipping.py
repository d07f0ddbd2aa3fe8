"""Serialization support for helper functions that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are shipped with the tasks that call them.

    By default, Spark pickles them by reference, which requires this package on every executor.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
