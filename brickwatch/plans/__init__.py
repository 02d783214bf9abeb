"""Runnable jobs: each reads tables from a directory, applies operators and returns a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs that write output also take a ``target`` directory,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
