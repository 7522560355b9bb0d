"""Runnable jobs. Each takes a session and a directory of input tables and returns a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain the DuckDB reference queries that the
tests validate job results against.
"""
