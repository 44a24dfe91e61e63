"""Writers: Parquet (the default), CSV with a header, any named Spark format,
catalog tables, and partition-wise overwrites."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from .readers import read_if_there

MODES = ("overwrite", "append", "errorifexists", "error", "ignore")
FILE_FORMATS = ("parquet", "csv", "json", "orc", "text")


def _mode(mode: str | None) -> str:
    m = (mode or "overwrite").strip().lower()
    if m not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {MODES}")
    return m


def _format(fmt: str | None) -> str:
    f = (fmt or "parquet").strip().lower()
    if f not in FILE_FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FILE_FORMATS}")
    return f


def write_frame(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, replace_present_only: bool = True) -> None:
    """Write ``df`` to ``path`` in a file format with a save mode.

    CSV gets a header line, and quotes keep text as it is, spaces around it
    included. With
    ``partition_by`` and mode overwrite, only the partitions present in ``df``
    are replaced (dynamic partition overwrite; ``replace_present_only=False``
    replaces the whole target, which skips the per-partition staging when a
    table is first created); rows are rebalanced on the
    partition columns first, so each partition gets few, well-sized files
    (adaptive execution splits a partition too big for one task).
    """
    fmt, mode = _format(fmt), _mode(mode)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = (w.option("header", True).option("escape", '"').option("quoteAll", True)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode",
                                                "dynamic" if replace_present_only else "static")
    w.save(path)


def count_output(spark, path: str, fmt: str = "parquet") -> int:
    """Rows stored at ``path`` (0 when nothing is there yet). For Parquet and
    ORC the count comes from file footers."""
    reader = spark.read.format(_format(fmt))
    if fmt == "csv":
        reader = reader.option("header", True)
    stored = read_if_there(reader, path)
    return stored.count() if stored is not None else 0


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet, replacing earlier output at ``path`` by default."""
    write_frame(df, path, "parquet", mode)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header line."""
    write_frame(df, path, "csv", mode)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None,
               mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table, replacing any table of that name.

    With ``path`` the table's files live there (an external table in shared
    storage); otherwise in the session's warehouse.
    """
    w = df.write.mode(_mode(mode)).format(_format(fmt))
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
