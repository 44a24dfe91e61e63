"""Loading the named tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def name_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Let the session's catalog find tables of a data folder by name (as temporary views)."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
