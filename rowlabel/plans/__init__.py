"""Runnable jobs over a data folder of Parquet tables (``<folder>/<table>.parquet``).

Each job is a function ``(spark, data_dir, **params) -> DataFrame``. Jobs that
write take their output location from the session's shared folder
(``spark.checkpoint.dir``) unless a path is passed.
"""
