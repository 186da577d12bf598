"""Column expressions and small array helpers that run on executors."""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
