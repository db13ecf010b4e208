"""Predefined queries that run the operators and jobs on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate job output is written
to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the
sibling ``<topic>_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
