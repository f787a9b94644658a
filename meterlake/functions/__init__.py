"""Scalar and aggregate expressions.

Every function takes and returns Spark SQL strings, so the results work in ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``, and an entire expression is sent to the JVM in one call.
Only Spark's built-in functions are used, so no rows are processed in Python.
"""
