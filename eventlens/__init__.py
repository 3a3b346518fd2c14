"""eventlens: event-data analytics on Spark.

DataFrame-in, DataFrame-out operators for traffic metrics, time windows,
leaderboards, event-sequence patterns, dimension enrichment, de-duplication,
change-data replication and trip analytics, in batch and streaming form.

Layout:

- ``eventlens.tables``      declared schemas and table loaders
- ``eventlens.sources``     readers: text, CSV, JSON lines, JDBC, topic records, change feeds
- ``eventlens.sinks``       writers: files, JDBC append and upsert, topics, key-value stores
- ``eventlens.functions``   shared column expressions
- ``eventlens.operators``   batch operators (windows, scans, patterns, joins, dedup, trips)
- ``eventlens.streaming``   Structured Streaming jobs and keyed state processors
- ``eventlens.plans``       ready-made jobs over the project tables, one per report
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    User functions, pandas UDFs and stateful processors defined here then run on
    executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
