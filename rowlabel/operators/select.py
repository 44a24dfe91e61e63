"""Projections: keep and rename columns, or trim a labelled result."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check_exists(df: DataFrame, cols: Sequence[str], what: str) -> None:
    known = set(df.columns)
    missing = [c for c in cols if c not in known and "." not in c]
    if missing:
        raise ValueError(f"{what}: no such column(s) {missing}; available {df.columns}")


def select_alias(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keep and rename columns given as an ordered ``source -> output`` mapping.

    Sources may be qualified (``alias.column``) after a join. A missing source
    column raises before any data is read (Spark analyses the projection).
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    _check_exists(df, [s for s, _ in pairs], "select_alias")
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def select_positional(df: DataFrame, columns: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """The same from two parallel lists: the i-th column named by the i-th alias."""
    if aliases is None or len(aliases) == 0:
        aliases = [c.split(".")[-1] for c in columns]
    if len(columns) != len(aliases):
        raise ValueError(f"{len(columns)} columns but {len(aliases)} aliases")
    return select_alias(df, list(zip(columns, aliases)))


def select_output_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Trim a labelled frame to a scenario's output columns, in that order.

    Rules may read columns that are not written. ``None`` keeps every column.
    """
    if columns is None:
        return df
    _check_exists(df, columns, "output columns")
    return df.select(*[F.col(c) for c in columns])
