"""fleetlens: trajectory analytics for robot fleets on Apache Spark.

The library loads per-robot CSV position logs into validated tables and
answers questions about them at fleet scale: how far each robot ranged,
when and where robots were close, how long, and how fast each one moved
inside labelled time intervals.

Layout:

* ``functions``  column expressions (parsing, geometry, tick windows, text)
* ``sources``    reading stored tables and landed CSV lines, writing stores
* ``operators``  DataFrame -> DataFrame building blocks (clean samples,
                 skew-safe sequence scans, grid proximity joins, range joins)
* ``plans``      the named queries, each ``(spark, tables_path, ...)``
* ``streaming``  the same work as Structured Streaming jobs
"""

__all__ = ["session"]
