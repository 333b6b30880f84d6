"""tessera: log, table, text and model jobs written as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions (packed times, URL hosts, IPv4 numbers,
  Java-style splitting, the training alphabet).
* ``sources`` - readers for the raw line tables, JSON, Avro and JDBC.
* ``sinks`` - text, JSON, JDBC, catalog and wide-column writers.
* ``operators`` - reusable relational and iterative building blocks.
* ``plans`` - the jobs themselves, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package run inside Spark tasks (pandas and Arrow batch
# functions). Pickling them by value lets executors run them without the
# package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
