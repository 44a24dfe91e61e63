"""Row filters: equality conjunctions, run-date partitions, SQL text, bounds, regex.

Every filter is a plain ``where`` on built-in expressions, so Catalyst pushes
comparisons with literals into the Parquet scan (row-group skipping) and,
for partitioned tables, prunes whole partitions.
"""

from __future__ import annotations

from typing import Any, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import typed_literal, within_bounds
from ..specs import Operator


def equality_predicate(df: DataFrame, conditions: Mapping[str, Any]) -> Column | None:
    """AND of ``column = value``, each value cast to its column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = None
    for col, value in conditions.items():
        name = col.split(".")[-1]
        if name not in types:
            raise ValueError(f"filter column {col!r} not in {df.columns}")
        p = F.col(col) == typed_literal(value, types[name])
        out = p if out is None else out & p
    return out


def filter_equality(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep rows where every listed column equals its value; NULL never equals."""
    pred = equality_predicate(df, conditions)
    return df if pred is None else df.where(pred)


def filter_run_date(df: DataFrame, run_date: str, column: str = "ds_partition_dt") -> DataFrame:
    """Restrict a table to the partition of one run date.

    The bare column is compared with a date literal, which is what partition
    pruning and Parquet filter pushdown need.
    """
    return df.where(F.col(column) == F.lit(run_date).cast("date"))


def predicate_sql(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows where a boolean Spark SQL expression is true (NULL drops the row).

    Spark parses and analyses the expression here, so a bad one raises before
    any row is read.
    """
    if condition is None or not str(condition).strip():
        raise ValueError("empty predicate")
    return df.where(F.expr(condition))


def operator_predicate(op: Operator) -> Column:
    """The Column of one structured operator (range or count)."""
    return within_bounds(op.column, op.min, op.max, op.inclusive)


def operators_predicate(ops: Iterable[Operator | Mapping[str, Any]]) -> Column:
    """AND of several structured operators."""
    out = None
    for op in ops:
        op = op if isinstance(op, Operator) else Operator.from_dict(op)
        p = operator_predicate(op)
        out = p if out is None else out & p
    if out is None:
        raise ValueError("no operators given")
    return out


def predicate_operators(df: DataFrame, ops: Iterable[Operator | Mapping[str, Any]]) -> DataFrame:
    """Keep rows where every structured operator holds."""
    return df.where(operators_predicate(ops))


def predicate_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose ``column`` contains a match of ``pattern`` (unanchored,
    case-sensitive, Java regex); NULL text never matches."""
    return df.where(F.col(column).rlike(pattern))
