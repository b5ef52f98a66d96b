"""Load, refine, report on and search consumer complaints with PySpark."""

import sys

from pyspark import cloudpickle

from plaintlake.contract import ColumnContract
from plaintlake.session import build_session
from plaintlake.sources.lake import Lake

# Pickle task helpers by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ColumnContract", "Lake", "build_session"]
