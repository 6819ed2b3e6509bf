"""Scalar functions composed from Spark SQL built-ins.

Each takes and returns SQL expression strings, so they can be nested and passed to `selectExpr`, `where`
or `spark.sql`. None runs Python on executors or depends on the session time zone.
"""
