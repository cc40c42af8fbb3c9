"""keyjoin: match, de-duplicate and load large tables on composite keys with Spark.

The package turns a keyed two-table match job into plain Spark DataFrame plans:
read each side through SQL or files, key rows on a null-safe composite key,
reduce each side to one deterministic survivor row per key, select matched,
one-sided or outer-joined keys, and replace or merge the result into an
existing table, or export it as text.

Subpackages
-----------
functions  column expressions: keys, renderers, text helpers
operators  DataFrame-to-DataFrame building blocks (survivors, joins, co-groups, sketches)
sources    readers: SQL queries, CSV files, sales CSV lines, topic messages
sinks      writers: safe truncate-and-load, upsert, incremental load, text export
streaming  Structured Streaming jobs over the trip-event topic
plans      ready-made jobs over the trip, complaint, sales and message tables
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors run
# the pandas steps without having the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
