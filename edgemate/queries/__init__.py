"""Predefined queries over a directory of the Parquet tables listed in ``sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any files or tables it writes go to
a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a
``*_SQL`` reference implementation in the DuckDB dialect, and the tests compare the two results.
"""
