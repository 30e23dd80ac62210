"""Scalar and aggregate expressions.

These functions take and return Spark SQL strings, for use in ``selectExpr``, ``where`` and
``expressions.named_columns``. A SQL string reaches the JVM in one Py4J call, whereas a ``Column`` tree needs several
calls per operator. On a 90-column lap table, this cuts planning time from seconds to milliseconds.
"""
