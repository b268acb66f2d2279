"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes goes to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference SQL that
the tests compare the results against.
"""
