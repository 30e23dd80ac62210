"""Named queries. Each takes a Spark session and an input directory, and wires sources to operators or runs a job.

A query that runs a job writes to a new directory under ``spark.checkpoint.dir``; call the job directly to choose the
output directory. ``sql/`` holds plain DuckDB SQL reference implementations of most queries, which the tests compare
against.
"""
