"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write their results accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, an equivalent DuckDB statement
is defined next to it, and the tests check that their results match.
"""
