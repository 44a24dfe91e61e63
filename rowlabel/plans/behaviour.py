"""Jobs that compare customers' orders with each other and with their own past.

Their results set the limits of labelling rules, or take the place of fixed limits.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import join_as_of, running_totals
from ..operators.rollup import entity_rollup
from ..operators.versions import latest_versions
from ..session import materialize
from ..tables import load
from .labelling import ENTITY_ROLLUP_SQL, RUN_DATE


def rank_scores(rows: DataFrame, measures: Sequence[str], levels: int = 5) -> dict[str, Column]:
    """Per measure, a score from 1 to ``levels`` by the share of rows with a smaller value.

    Equal values get equal scores, so where many rows are equal a score may not occur. Only the
    smallest value of each score is fetched, at most ``levels`` for a measure; the scores are
    then plain comparisons, and no row is joined or sorted, however often its value occurs.
    Rows are counted per value before the values are ordered. Null values get no score.
    """
    held = rows.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(28,2)").alias("value")) for m in measures])))
    counted = held.where("value IS NOT NULL").groupBy("measure", "value").agg(F.count("*").alias("n"))
    below = running_totals(counted, ["value"], {"so_far": F.col("n")}, ["measure"])
    sizes = counted.groupBy("measure").agg(F.sum("n").alias("size"))  # one row per measure
    scored = below.join(F.broadcast(sizes), "measure").withColumn("score", F.expr(f"1 + {int(levels)} * (so_far - n) DIV size").cast("int"))
    cuts = scored.groupBy("measure", "score").agg(F.min("value").alias("least")).orderBy("measure", "score").collect()

    def score(measure: str) -> Column:
        steps = [(c["least"], c["score"]) for c in cuts if c["measure"] == measure]
        return reduce(lambda rest, step: F.when(F.col(measure) >= F.lit(step[0]), F.lit(step[1])).otherwise(rest), steps, F.lit(None).cast("int"))

    return {m: score(m) for m in measures}


def customer_rank_scores(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Recency, frequency and value of each ordering customer, scored from 1 to 5 against all others.

    Rules on these scores keep pace with the data, where fixed amounts and day limits would not.
    """
    rollup = entity_rollup(load(spark, data_dir, "customer_master"), load(spark, data_dir, "purchase_orders"), as_of, ["customer_id"])
    customers = materialize(rollup.where("order_count > 0").select(
        "customer_id", (-F.col("days_since_last_order")).alias("recency"), F.col("order_count").alias("frequency"),
        F.col("total_order_value").alias("value")), spark, "ordering-customers")
    scores = rank_scores(customers, ["recency", "frequency", "value"])
    return customers.select("customer_id", *[column.alias(f"{name}_score") for name, column in scores.items()])


def idle_time_curve(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """The share of customers still idle after n days without an order, for every n on which some returned.

    Customers who have not returned yet count for as long as they have been watched (the
    Kaplan-Meier estimate), so recent ones do not make waiting times look short.
    """
    end = F.lit(str(as_of)).cast("date")
    orders = latest_versions(load(spark, data_dir, "purchase_orders").select("order_id", "customer_id", "order_ts", "ingested_at"))
    # at most one row per customer and day, so even the busiest customer is a small group
    days = orders.select("customer_id", F.to_date("order_ts").alias("day")).where(F.col("day") <= end).distinct()
    days = days.join(load(spark, data_dir, "customer_master").select("customer_id"), "customer_id", "left_semi")
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spells = days.select("day", following.alias("next")).select(
        F.datediff(F.coalesce("next", end), "day").alias("idle_days"), F.col("next").isNotNull().alias("back"))
    lengths = spells.groupBy("idle_days").agg(F.count("*").alias("n"), F.count_if("back").alias("returned"))
    # one row per number of days from here on
    longer = Window.orderBy(F.desc("idle_days"))
    shorter = Window.orderBy("idle_days").rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
    return curve.select("idle_days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_idle"))


def unusual_orders(orders: DataFrame, times: int = 5, least_orders: int = 5, days: int = 365) -> DataFrame:
    """Orders of more than ``times`` the customer's average amount in the ``days`` before.

    ``orders`` needs order_id, customer_id, order_ts and amount (decimal, two places), one row per
    order. Orders at the same instant are not in each other's history; a history of fewer than
    ``least_orders`` orders tells nothing. Adds earlier_orders and usual_amount.

    A history is the difference of two running totals, so no order is paired with its history and
    a customer with very many orders is spread over many tasks. Orders keep their place beside the
    totals, so nothing is read again to find them.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_ts IS NOT NULL")
    cents = (F.col("amount") * 100).cast("long")
    totals = running_totals(dated, ["order_ts"], {"cents": cents, "n": F.lit(1)}, ["customer_id"], before=True)
    too_old = F.expr(f"order_ts - INTERVAL '{int(days)} 00:00:00.000001' DAY TO SECOND")
    found = join_as_of(totals, ["cents", "n"], "customer_id", too_old, "order_ts", ["n"], "_left_out")

    def within(total: str) -> Column:
        return F.col(f"before_{total}") - F.coalesce(F.col(f"_left_out.{total}"), F.lit(0))

    history = found.select(*orders.columns, within("n").alias("earlier_orders"), within("cents").alias("_cents"))
    is_unusual = (F.col("amount") * F.col("earlier_orders") * 100).cast("decimal(38,0)") > F.col("_cents").cast("decimal(38,0)") * times
    return history.where((F.col("earlier_orders") >= least_orders) & is_unusual).select(
        *orders.columns, "earlier_orders", (F.col("_cents") / F.col("earlier_orders") / 100).alias("usual_amount"))


def unusual_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders far above what the same customer usually spent in the year before."""
    orders = latest_versions(load(spark, data_dir, "purchase_orders").select("order_id", "customer_id", "order_ts", "amount", "ingested_at"))
    return unusual_orders(orders.drop("ingested_at").where("customer_id IS NOT NULL AND amount > 0"))


# Reference SQL (DuckDB dialect) that states exactly what the jobs return.

CUSTOMER_RANK_SCORES_SQL = f"""
WITH r AS (SELECT * FROM ({ENTITY_ROLLUP_SQL}) WHERE order_count > 0)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_order_value) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM r
"""

_CURRENT_ORDERS = """
current_orders AS (
  SELECT DISTINCT order_id, customer_id, order_ts, amount FROM purchase_orders
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)"""

IDLE_TIME_CURVE_SQL = f"""
WITH {_CURRENT_ORDERS},
days AS (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM current_orders
         WHERE customer_id IN (SELECT customer_id FROM customer_master) AND CAST(order_ts AS DATE) <= DATE '{RUN_DATE}'),
spells AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days),
lengths AS (SELECT datediff('day', day, coalesce(next, DATE '{RUN_DATE}')) AS length, next IS NOT NULL AS back FROM spells),
ends AS (SELECT length, count(*) AS returned FROM lengths WHERE back GROUP BY length),
risks AS (SELECT e.length, e.returned, count(*) AS at_risk FROM ends e JOIN lengths l ON l.length >= e.length GROUP BY ALL)
SELECT CAST(r.length AS INTEGER) AS idle_days, r.at_risk, r.returned, product(1 - s.returned / s.at_risk) AS still_idle
FROM risks r JOIN risks s ON s.length <= r.length GROUP BY ALL
"""

UNUSUAL_ORDER_REPORT_SQL = f"""
WITH {_CURRENT_ORDERS},
orders AS (SELECT * FROM current_orders WHERE customer_id IS NOT NULL AND amount > 0)
SELECT o.order_id, o.customer_id, o.order_ts, o.amount, count(*) AS earlier_orders, sum(h.amount)::DOUBLE / count(*) AS usual_amount
FROM orders o JOIN orders h ON h.customer_id = o.customer_id AND h.order_ts < o.order_ts AND h.order_ts >= o.order_ts - INTERVAL 365 DAY
GROUP BY ALL HAVING count(*) >= 5 AND o.amount * count(*) > 5 * sum(h.amount)
"""
