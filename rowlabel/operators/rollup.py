"""Entity rollups: aggregate child rows to the entity grain, then attach them.

Rolling child rows up *before* the join keeps the join one-to-one, so every
entity is labelled once (not once per child row). Both aggregations combine
map-side, so a customer holding a large share of all orders costs one partial
row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_on_sql

ORDER_MEASURES = ("total_order_value", "order_count", "last_order_date", "days_since_last_order")


def _date(d: str | dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


def order_rollup(orders: DataFrame, as_of: str | dt.date, key: str = "customer_id") -> DataFrame:
    """Per-customer order totals as of a date.

    A customer's orders are the rows with that customer id and an order date on
    or before ``as_of``, one per order id: the version with the greatest
    ``ingested_at`` (re-deliveries count once; any status counts). Output:
    ``key, total_order_value`` (sum of amounts, NULLs skipped), ``order_count``
    (distinct orders) and ``last_order_date``. Rows with a NULL key are ignored.

    Plan: filter (pushed to the scan) -> aggregate by (key, order id) taking the
    latest amount with ``max_by`` (fixed-width hash aggregate) -> aggregate by
    key. The first shuffle is spread by order id, the second is pre-combined.
    """
    order_date = F.to_date("order_ts")
    # a bare timestamp bound (not to_date(order_ts)) so the scan can skip row groups
    cut = F.col("order_ts") < F.date_add(_date(as_of), 1).cast("timestamp_ntz")
    per_order = (
        orders.where(F.col(key).isNotNull() & cut)
        .groupBy(key, "order_id")
        .agg(F.max_by("amount", "ingested_at").alias("amount"),
             F.max_by(order_date, "ingested_at").alias("order_date"))
    )
    return per_order.groupBy(key).agg(
        F.sum("amount").alias("total_order_value"),
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("last_order_date"),
    )


def order_rollup_by_date(orders: DataFrame, dates: Sequence[str | dt.date], key: str = "customer_id") -> DataFrame:
    """Per-customer order totals for several as-of dates in one pass.

    Columns ``<measure>__<k>`` hold the :func:`order_rollup` measures as of
    ``dates[k]``; the feed is read, reduced per order and aggregated once,
    with one conditional aggregate per date.
    """
    last = max(str(d) for d in dates)
    order_date = F.to_date("order_ts")
    cut = F.col("order_ts") < F.date_add(_date(last), 1).cast("timestamp_ntz")
    per_order = (orders.where(F.col(key).isNotNull() & cut).groupBy(key, "order_id")
                 .agg(F.max_by("amount", "ingested_at").alias("amount"),
                      F.max_by(order_date, "ingested_at").alias("order_date")))
    aggs = []
    for k, d in enumerate(dates):
        inside = F.col("order_date") <= _date(d)
        aggs += [F.sum(F.when(inside, F.col("amount"))).alias(f"total_order_value__{k}"),
                 F.count_if(inside).alias(f"order_count__{k}"),
                 F.max(F.when(inside, F.col("order_date"))).alias(f"last_order_date__{k}")]
    return per_order.groupBy(key).agg(*aggs)


def _measures(child_alias: str, total_type, as_of: str | dt.date, suffix: str = "") -> list:
    def c(name: str):
        return F.col(f"{child_alias}.{name}{suffix}")
    return [
        F.coalesce(c("total_order_value"), F.lit(0).cast(total_type)).alias(f"total_order_value{suffix}"),
        F.coalesce(c("order_count"), F.lit(0).cast("bigint")).alias(f"order_count{suffix}"),
        c("last_order_date").alias(f"last_order_date{suffix}"),
        F.datediff(_date(as_of), c("last_order_date")).alias(f"days_since_last_order{suffix}"),
    ]


def attach_rollup(entities: DataFrame, rollup: DataFrame, as_of: str | dt.date | Sequence[str],
                  conditions: Sequence[str] | None = None, how: str = "left",
                  entity_alias: str = "customer_master", child_alias: str = "purchase_orders",
                  key: str = "customer_id") -> DataFrame:
    """Left-join per-entity measures onto every entity row.

    ``conditions`` are SQL strings over the two aliases; a one-sided condition
    (say, only active customers) stays in ``ON``, so it removes the match and
    keeps the entity with zero totals. Entities without orders get total 0,
    count 0 and NULL dates; ``days_since_last_order`` counts days to ``as_of``.
    With a list of dates (and a rollup from :func:`order_rollup_by_date`) the
    measures of date ``k`` carry the suffix ``__<k>``.
    """
    conds = list(conditions) if conditions else [f"{entity_alias}.{key} = {child_alias}.{key}"]
    joined = join_on_sql(entities.alias(entity_alias), rollup.alias(child_alias), conds, how)
    cols = [F.col(f"{entity_alias}.{c}") for c in entities.columns]
    if isinstance(as_of, (list, tuple)):
        total_type = rollup.schema["total_order_value__0"].dataType
        for k, d in enumerate(as_of):
            cols += _measures(child_alias, total_type, d, f"__{k}")
    else:
        cols += _measures(child_alias, rollup.schema["total_order_value"].dataType, as_of)
    return joined.select(*cols)


def entity_rollup(customers: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-11-11",
                  columns: Sequence[str] | None = None, conditions: Sequence[str] | None = None) -> DataFrame:
    """One row per customer with its order measures as of ``as_of``.

    ``columns`` picks the customer columns to keep (default: all of them).
    """
    ents = customers if columns is None else customers.select(*columns)
    return attach_rollup(ents, order_rollup(orders, as_of), as_of, conditions)


def with_group_stats(df: DataFrame, by: Sequence[str], stats: dict[str, F.Column]) -> DataFrame:
    """Attach per-group aggregates to every row, like ``agg(x) OVER (PARTITION BY by)``
    but without a window.

    A window puts each group in one task, so a group holding a third of the
    rows becomes a third of the work of one task. Here the aggregates are
    computed with a grouped aggregation (combined map-side), and joined back
    on the group key with NULL-safe equality (a NULL key is a group of its
    own, as in a window). Spark chooses how to join the rows with the one row per group.
    """
    keys = [F.col(k).alias(f"__g_{i}") for i, k in enumerate(by)]
    per_group = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in stats.items()])
    right = per_group
    cond = None
    for i, k in enumerate(by):
        c = df[k].eqNullSafe(right[f"__g_{i}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*[f"__g_{i}" for i in range(len(by))])
