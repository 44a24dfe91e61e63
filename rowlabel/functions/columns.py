"""Reusable Column builders. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised(c: str | Column) -> Column:
    """Trimmed, lower-cased text, so case and surrounding spaces never matter."""
    return F.lower(F.trim(col_of(c)))


def typed_literal(value: Any, dtype: DataType) -> Column:
    """A literal compared as the column's type, e.g. the string '2024-11-11' as a date."""
    return F.lit(value).cast(dtype)


def bands(c: str | Column, cuts: Sequence[Any], names: Sequence[str]) -> Column:
    """Bucket a number by ascending cut points: below ``cuts[i]`` is ``names[i]``,
    at or above the last cut is ``names[-1]``; NULL stays NULL.

    ``len(names)`` must be ``len(cuts) + 1`` and the cuts must ascend.
    """
    if len(names) != len(cuts) + 1:
        raise ValueError(f"{len(cuts)} cut points need {len(cuts) + 1} names, got {len(names)}")
    if any(a >= b for a, b in zip(cuts, cuts[1:])):
        raise ValueError(f"cut points must ascend: {list(cuts)}")
    x = col_of(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for cut, name in zip(cuts, names):
        expr = expr.when(x < F.lit(cut), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def within_bounds(c: str | Column, lo: Any = None, hi: Any = None, inclusive: bool = False) -> Column:
    """``lo < c < hi`` (or ``<=`` when inclusive); an absent bound is no bound.

    A NULL value gives NULL, which filters treat as false.
    """
    x = col_of(c)
    parts = []
    if lo is not None:
        parts.append(x >= F.lit(lo) if inclusive else x > F.lit(lo))
    if hi is not None:
        parts.append(x <= F.lit(hi) if inclusive else x < F.lit(hi))
    if not parts:
        return F.lit(True)
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def hash_bucket(key: str | Column, seed: int | str, buckets: int = 100) -> Column:
    """A stable bucket in ``[0, buckets)`` from ``md5('<seed>:<key>')``.

    The first 8 hex digits of the digest, read as a number, modulo ``buckets``.
    It depends only on the seed and the key, never on partitioning or order,
    and any SQL engine with md5 computes the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def is_held_out(key: str | Column, seed: int | str = 42, test_percent: int = 30) -> Column:
    """True for the seeded, unstratified test share of rows (about ``test_percent``%)."""
    return hash_bucket(key, seed, 100) < F.lit(test_percent)


def email_is_bad(c: str | Column) -> Column:
    """A present e-mail that, trimmed, lacks exactly one '@' with text on both sides."""
    e = F.trim(col_of(c))
    ats = F.length(e) - F.length(F.regexp_replace(e, "@", ""))
    ok = (ats == 1) & ~e.startswith("@") & ~e.endswith("@")
    return col_of(c).isNotNull() & ~ok
