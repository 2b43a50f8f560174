"""authlens: Spark-native analytics for Windows-style authentication logs.

The library turns raw comma-separated authentication log lines (and the
structured collector feed, asset inventory and account directory around
them) into event tables, access rankings, weighted relation graphs,
all-combination relation sweeps, time-window reports and streaming
aggregates.  Every operator is a plain function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans, prunes
and partitions the work; the caller owns the SparkSession.

Layout:

* ``authlens.sources``   -- reading tables and raw logs, writing sinks
* ``authlens.functions`` -- column expressions (line cleaning, keys, windows)
* ``authlens.operators`` -- DataFrame -> DataFrame operators
* ``authlens.plans``     -- whole jobs over a data folder ``(spark, data_dir)``
* ``authlens.streaming`` -- Structured Streaming versions of the jobs
"""

from authlens.schema import ATTRIBUTES, EVENT_FIELDS

__all__ = ["ATTRIBUTES", "EVENT_FIELDS"]
