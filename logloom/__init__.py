"""logloom: log, text and event-stream analytics on Spark.

Packages: ``functions`` (column expressions), ``sources`` (tables, parsers,
formats, catalog), ``operators`` (skew-safe aggregation and joins, ranking,
relational helpers, layout, mergeable aggregates), ``plans`` (batch jobs) and
``streaming`` (Structured Streaming jobs).  ``logloom.cli`` runs any job.
"""
