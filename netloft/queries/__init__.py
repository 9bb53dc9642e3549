"""Predefined queries that run the library's jobs on a directory of the standard input tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Any data it writes goes to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent DuckDB statement defined next
to them, and the tests compare the two results.
"""
