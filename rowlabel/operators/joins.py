"""Joins from declarative specs: triples, SQL text, shared keys and band lookups.

Spark picks the physical strategy. Equi-joins become sort-merge or, when a side
is small by the optimizer's size estimate (``autoBroadcastJoinThreshold``) or by
its measured shuffle size at run time (adaptive execution), broadcast hash
joins; adaptive skew handling splits a hot key's partition. The band lookup is
an equi-join too, on buckets of the value.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOW = {
    "inner": "inner",
    "cross": "cross",
    "left": "left", "left_outer": "left", "leftouter": "left",
    "right": "right", "right_outer": "right", "rightouter": "right",
    "full": "full", "outer": "full", "full_outer": "full", "fullouter": "full",
    "left_semi": "left_semi", "leftsemi": "left_semi", "semi": "left_semi",
    "left_anti": "left_anti", "leftanti": "left_anti", "anti": "left_anti",
}

_OPS = {
    "==": lambda a, b: a == b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
}


def normalise_how(how: str) -> str:
    """One spelling per join type: ``left_outer`` and ``leftouter`` mean ``left``."""
    key = str(how).strip().lower().replace(" ", "_")
    if key not in _HOW:
        raise ValueError(f"unknown join type {how!r}; expected one of {sorted(set(_HOW.values()))}")
    return _HOW[key]


def triple_predicate(left: str, op: str, right: str) -> Column:
    """``[left, op, right]`` with column names on both sides."""
    if op not in _OPS:
        raise ValueError(f"unknown join operator {op!r}; expected one of {sorted(_OPS)}")
    return _OPS[op](F.col(left), F.col(right))


def sql_predicate(left: str, op: str, right: str) -> Column:
    """``[left, op, right]`` as SQL text: operands may be expressions or literals
    and the operator any SQL one (``LIKE``, ``<=>``, ``IN`` ...)."""
    return F.expr(f"{left} {op} {right}")


def _and(preds: Sequence[Column]) -> Column | None:
    return reduce(lambda a, b: a & b, preds) if preds else None


def join_step(left: DataFrame, right: DataFrame, on: Sequence[Column], how: str) -> DataFrame:
    """One join; an empty condition list is allowed only for a cross join."""
    how = normalise_how(how)
    cond = _and(list(on))
    if cond is None:
        if how != "cross":
            raise ValueError(f"a {how} join needs at least one condition")
        return left.crossJoin(right)
    return left.join(right, cond, how)


def join_chain(frames: Sequence[DataFrame], aliases: Sequence[str],
               conditions: Sequence[Sequence[str | Sequence[str]]], how: str | Sequence[str] = "inner",
               sql: bool = False) -> DataFrame:
    """Left-deep chain over aliased tables.

    ``conditions[k]`` holds the ``[left, op, right]`` triples (ANDed) that join
    table ``k + 1`` to everything before it, so a step may use any earlier
    alias and one table may appear twice under two aliases. A condition may also be one SQL
    text, such as ``"a.id = b.id AND b.n > 0"``. ``how`` is one type
    for the whole chain or one per step. With ``sql=True`` each triple is SQL
    text instead of column names. Columns keep their aliases until the final
    projection selects and renames them.
    """
    if len(frames) < 2:
        raise ValueError("a join needs at least two tables")
    if len(aliases) != len(frames):
        raise ValueError(f"{len(frames)} tables but {len(aliases)} aliases")
    if len(set(aliases)) != len(aliases):
        raise ValueError(f"aliases must be distinct: {list(aliases)}")
    steps = len(frames) - 1
    if len(conditions) != steps:
        raise ValueError(f"{steps} join steps need {steps} condition lists, got {len(conditions)}")
    hows = [how] * steps if isinstance(how, str) else list(how)
    if len(hows) != steps:
        raise ValueError(f"{steps} join steps need {steps} join types, got {len(hows)}")
    build = sql_predicate if sql else triple_predicate
    out = frames[0].alias(aliases[0])
    for k in range(steps):
        preds = [F.expr(t) if isinstance(t, str) else build(*t) for t in conditions[k]]
        out = join_step(out, frames[k + 1].alias(aliases[k + 1]), preds, hows[k])
    return out


def join_on_sql(left: DataFrame, right: DataFrame, conditions: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ANDed SQL condition strings. A condition that names only one side
    stays in ``ON``: for a left join it removes matches but keeps the left row."""
    return join_step(left, right, [F.expr(c) for c in conditions], how)


def left_join_split(left: DataFrame, right: DataFrame, left_alias: str, right_alias: str,
                    conditions: Sequence[str], right_keys: Sequence[str],
                    columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A left outer join on SQL conditions, computed as matched pairs plus
    unmatched left rows, projected to ``columns`` (qualified source, name).

    ``right_keys`` must list every right-side column the conditions read.
    Adaptive execution can split a hot key only on the preserved side of an
    outer join; when the skew sits in the right side (one customer with a
    third of all orders), a plain left join leaves that key in one task. Here
    the matched pairs come from an inner join, where either side may be split,
    and the unmatched left rows from an anti join against the right side
    reduced to distinct key values (combined map-side). The result equals the
    left join, duplicates included.
    """
    lft, rgt = left.alias(left_alias), right.alias(right_alias)
    matched = join_on_sql(lft, rgt, conditions, "inner").select(*[F.col(s).alias(d) for s, d in columns])
    keys = right.select(*right_keys).distinct().alias(right_alias)
    unmatched = join_on_sql(lft, keys, conditions, "left_anti")
    types = {f.name: f.dataType for f in matched.schema.fields}
    filled = unmatched.select(*[
        (F.col(s) if s.split(".")[0] == left_alias else F.lit(None).cast(types[d])).alias(d) for s, d in columns])
    return matched.unionByName(filled)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on shared column names, keeping one copy of each key column."""
    return left.join(right, list(keys), normalise_how(how))


def band_lookup(df: DataFrame, bands: DataFrame, value: str, lower: str = "lower_bound",
                upper: str = "upper_bound", buckets: int = 1_000) -> DataFrame:
    """Attach to each row the band with ``lower <= value < upper`` (a NULL bound is
    unbounded). Bands must not overlap; rows with a NULL value or no band drop.

    The join runs on value buckets whose edges are quantiles of the bands' own
    bounds, so each bucket meets about as many bands wherever the bounds lie.
    Every band is listed once per bucket it touches (at most ``bands + buckets``
    rows in total), and the band condition is checked after the equi-join.
    """
    infinity = float("inf")
    ends = bands.select(F.explode(F.array(F.col(lower).cast("double"), F.col(upper).cast("double"))).alias("end"))
    edges = (ends.where(F.abs("end") < infinity)
             .agg(F.percentile_approx("end", [i / buckets for i in range(buckets + 1)])).first()[0])
    splits = [-infinity, *sorted(set(edges or [0.0])), infinity]

    def bucketed(frame: DataFrame, **numbers: Column) -> DataFrame:
        """Adds a bucket number per column; NaN, above all numbers, has the last one."""
        for name, number in numbers.items():
            found = Bucketizer(splits=splits, inputCol="__number", outputCol=name, handleInvalid="keep")
            frame = found.transform(frame.withColumn("__number", number.cast("double"))).drop("__number")
        return frame

    spread = bucketed(bands, __first=F.coalesce(F.col(lower).cast("double"), F.lit(-infinity)),
                      __last=F.coalesce(F.col(upper).cast("double"), F.lit(float("nan"))))
    first, last = F.col("__first").cast("int"), F.col("__last").cast("int")
    spread = spread.withColumn("__bucket", F.explode(F.sequence(first, F.greatest(first, last)).cast("array<double>"))).drop("__first", "__last")
    keyed = bucketed(df.where(F.col(value).isNotNull()), __bucket=F.col(value))
    low, high, v = F.col(f"__band.{lower}"), F.col(f"__band.{upper}"), F.col(f"__row.{value}")
    return (keyed.alias("__row").join(spread.alias("__band"), "__bucket")
            .where((low.isNull() | (low <= v)) & (high.isNull() | (v < high))).drop("__bucket", low, high))
