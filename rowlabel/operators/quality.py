"""Data-quality operators: row checks, quarantine splits, orphans and conflicts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import email_is_bad, normalised

#: the status values a customer row may carry (compared trimmed and lower-cased)
CUSTOMER_STATUSES = ("active", "inactive", "closed", "suspended")


def customer_checks(df: DataFrame, min_age: int = 0, max_age: int = 120,
                    statuses: Sequence[str] = CUSTOMER_STATUSES) -> DataFrame:
    """Add ``bad_email``, ``bad_age``, ``bad_status`` and ``is_valid``.

    Case and surrounding spaces never make a value bad; a NULL e-mail or age is
    not bad, a NULL status is.
    """
    bad_age = F.col("age").isNotNull() & ~F.col("age").between(min_age, max_age)
    bad_status = F.col("status").isNull() | ~normalised("status").isin(*statuses)
    out = df.withColumns({"bad_email": email_is_bad("email"), "bad_age": bad_age, "bad_status": bad_status})
    return out.withColumn("is_valid", ~(F.col("bad_email") | F.col("bad_age") | F.col("bad_status")))


def quarantine_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The first failing check's name, or NULL when every check passes."""
    expr = None
    for name, bad in checks:
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def orphan_rows(current: DataFrame, parents: DataFrame, key: str = "customer_id",
                parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is NULL (``missing_<key>``) or matches no parent
    (``unknown_customer``), with a ``reason`` column.

    One pass over ``current``: it is left-joined to the parents' distinct keys
    (reduced map-side) and tagged. The preserved side of that join is the
    child side, so adaptive execution may split a hot key's partition.
    """
    parent_key = parent_key or key
    keys = parents.select(F.col(parent_key).alias("__parent_key")).distinct().withColumn("__known", F.lit(True))
    tagged = current.join(keys, F.col(key) == F.col("__parent_key"), "left")
    reason = (F.when(F.col(key).isNull(), F.lit(f"missing_{key}"))
              .when(F.col("__known").isNull(), F.lit("unknown_customer")))
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__parent_key", "__known")


def value_conflicts(df: DataFrame, keys: Sequence[str], value: str, out: str = "statuses") -> DataFrame:
    """Keys holding at least two distinct values of ``value`` (NULL counts as a
    value), with those values sorted ascending, NULL first.

    ``collect_set`` combines map-side, so exact duplicate rows and hot keys are
    reduced before the shuffle; the set per key is bounded by the number of
    distinct values.
    """
    agg = df.groupBy(*keys).agg(F.collect_set(value).alias("__set"),
                                F.max(F.col(value).isNull().cast("int")).alias("__has_null"))
    n = F.size("__set") + F.col("__has_null")
    sorted_set = F.array_sort("__set")
    with_null = F.when(F.col("__has_null") == 1,
                       F.concat(F.array(F.lit(None).cast(df.schema[value].dataType)), sorted_set)
                       ).otherwise(sorted_set)
    return agg.where(n >= 2).select(*keys, with_null.alias(out))
