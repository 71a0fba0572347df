"""Smeltery: a bronze, silver and gold data lake on PySpark, with a text-to-SQL front end."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
