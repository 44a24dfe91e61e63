"""Jobs over dated tables: what was valid when, and what changed in between."""

from __future__ import annotations

import datetime as dt
import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalised
from ..operators.ordering import join_as_of
from ..operators.rules import rule_sql
from ..operators.versions import latest_versions
from ..session import fresh_path, materialize
from ..sources.writers import save_table
from ..specs import DatasetSpec
from ..tables import load
from .datasets import dataset_sources
from .engine import label_scenario, load_engine
from .labelling import CUSTOMER_SCENARIOS, customer_scenarios_sql, label_each_scenario, rollup_sql

#: every month end that has a full month of orders before it
MONTH_ENDS = tuple((dt.date(2022 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).isoformat() for m in range(1, 35))

NOT_OPEN = ("inactive", "closed", "suspended")


def inactive_account_orders(spark: SparkSession, data_dir: str, statuses: Sequence[str] = NOT_OPEN) -> DataFrame:
    """Orders placed while the customer's account was not open, by the status valid then.

    A status holds from its ``changed_at`` on, whenever it was recorded; of changes at the same
    time, the one recorded last counts. Customers' histories are sorted with the orders, not
    joined to them, so a customer with very many orders is spread over many tasks.
    """
    orders = latest_versions(load(spark, data_dir, "purchase_orders").select(
        "order_id", "customer_id", "order_ts", "amount", "ingested_at")).drop("ingested_at")
    changes = load(spark, data_dir, "status_changes")
    found = join_as_of(orders, changes, "customer_id", "order_ts", "changed_at", ["recorded_at", "change_id"], "change")
    status = normalised("change.new_status")
    return found.where(status.isin(*statuses)).select(
        "order_id", "customer_id", "order_ts", "amount", status.alias("status_then"), F.col("change.changed_at").alias("status_since"))


def snapshot_changes(snapshots: DataFrame, key: str, day: str, value: str, version: str) -> DataFrame:
    """What differs between each day of a snapshot table and the day before it in the table.

    A key's value on a day is that of its row with the greatest ``version``, then the greatest
    value. Returns key, change_date, change (added, removed or changed), status_before and
    status_after; a key that is missing for a day is removed and added again. Rows are
    shuffled once, by key; a key has at most one row per day.
    """
    days = snapshots.select(F.col(day).alias("_day")).distinct()
    # one row per calendar day, however large the table
    days = days.select("_day", F.row_number().over(Window.orderBy("_day")).alias("_n"), F.lead("_day").over(Window.orderBy("_day")).alias("_next"))
    daily = (snapshots.repartition(key).groupBy(key, F.col(day).alias("_day"))
             .agg(F.max(F.struct(version, value))[value].alias("_now")).join(F.broadcast(days), "_day"))
    history = Window.partitionBy(key).orderBy("_n")
    held = daily.select("*", F.lag("_n").over(history).alias("_n_before"), F.lag("_now").over(history).alias("_before"),
                        F.lead("_n").over(history).alias("_n_after"))
    nothing = F.lit(None).cast(snapshots.schema[value].dataType)
    follows = F.coalesce(F.col("_n_before") == F.col("_n") - 1, F.lit(False))
    ends = F.col("_next").isNotNull() & ~F.coalesce(F.col("_n_after") == F.col("_n") + 1, F.lit(False))

    def event(date: str, change: str, before: Column, after: Column) -> Column:
        return F.struct(F.col(date).alias("change_date"), F.lit(change).alias("change"), before.alias("status_before"), after.alias("status_after"))

    now, before = F.col("_now"), F.col("_before")
    events = F.array_compact(F.array(
        F.when(~follows, event("_day", "added", nothing, now)).when(~now.eqNullSafe(before), event("_day", "changed", before, now)),
        F.when(ends, event("_next", "removed", now, nothing))))
    return held.select(key, F.inline(events))


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily status snapshots as a log of records added, removed or given another status."""
    return snapshot_changes(load(spark, data_dir, "status_snapshots"), "id", "ds_partition_dt", "ds_record_status", "loaded_at")


def _order_entries(orders: DataFrame, as_known: bool) -> DataFrame:
    """What orders add to their customer's totals: amount, n and date, from period ``k`` on.

    As known at the time, every delivered version of an order adds what it changed.
    """
    versions = Window.partitionBy("customer_id", "order_id").orderBy("ingested_at")
    if not as_known:
        so_far = versions.rowsBetween(Window.unboundedPreceding, 0)
        latest = orders.select("customer_id", F.max("k").over(so_far).alias("k"), F.max("date").over(so_far).alias("date"), "amount",
                               F.lit(1).alias("n"), F.lead("ingested_at").over(versions).alias("_next"))
        return latest.where("_next IS NULL").drop("_next")
    amount = F.coalesce("amount", F.lit(0))
    changes = orders.select("customer_id", "k", "date", (amount - F.coalesce(F.lag(amount).over(versions), F.lit(0))).alias("amount"),
                            F.when(F.lag("ingested_at").over(versions).isNull(), 1).otherwise(0).alias("n"),
                            F.lag("ingested_at").over(versions).eqNullSafe(F.col("ingested_at")).alias("_repeated"))
    return changes.where("NOT _repeated").drop("_repeated")


def dataset_history(spec: DatasetSpec, sources: dict[str, DataFrame], changes: DataFrame, run_dates: Sequence[str],
                    as_known: bool = False) -> DataFrame:
    """A customer rollup dataset as of each of several dates: one row per customer and ``run_date``.

    Orders and status changes are read once and reduced to one entry per customer and period
    between two run dates; the measures of each date add up the periods before it. The
    customer's status is the one valid at the end of the date. With ``as_known``, each date sees
    only the order versions and status changes that had arrived by its end, and a struct
    ``restated`` holds the same row from all that is known now. The two are brought together
    once per customer, before there is a row for every date.
    """
    entity, step = spec.tables[0], spec.joins[0]
    customers = sources[entity]
    dates = F.array(*[F.lit(d).cast("date") for d in sorted(run_dates)])
    last = F.date_add(F.lit(max(run_dates)).cast("date"), 1).cast("timestamp_ntz")
    # the versions of an order meet before anything depends on what was known, so both views share this shuffle
    dated_orders = (sources[step.table].where(F.col("customer_id").isNotNull() & (F.col("order_ts") < last))
                    .select("customer_id", "order_id", "ingested_at", "amount", F.to_date("order_ts").alias("date"))
                    .repartition("customer_id", "order_id"))

    def entries(as_known: bool) -> DataFrame:
        """Customers with what their orders and status changes add in each period."""
        def period(valid: Column, arrival: str) -> Column:
            """Number of the first run date that an entry counts for."""
            first = F.greatest(valid, F.to_date(arrival)) if as_known else valid
            return F.size(F.filter(dates, lambda d: d < first))

        orders = (_order_entries(dated_orders.withColumn("k", period(F.col("date"), "ingested_at")), as_known).groupBy("customer_id", "k")
                  .agg(F.sum("amount").alias("total"), F.sum("n").alias("n"), F.max("date").alias("last"))
                  .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("k", "total", "n", "last"))).alias("_orders")))
        status_at = F.struct("changed_at", "recorded_at", "change_id", "new_status")
        statuses = (changes.where(F.col("changed_at") < last).groupBy("customer_id", period(F.to_date("changed_at"), "recorded_at").alias("k"))
                    .agg(F.max(status_at).alias("status"))
                    .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("k", "status"))).alias("_statuses")))
        return customers.join(orders, "customer_id", "left").join(statuses, "customer_id", "left")

    def until(entries: str) -> Column:
        return F.filter(entries, lambda e: e["k"] <= F.col("_k"))

    money = "decimal(28,2)"

    def measured(dated: DataFrame, *kept: str) -> DataFrame:
        """The dataset's columns, and those ``kept``, from entries beside a run date and its number ``_k``."""
        status = F.array_max(F.transform(until("_statuses"), lambda e: e["status"]))["new_status"]
        measures = F.struct(
            "customer_id", F.aggregate("_orders", F.lit(0).cast(money), lambda a, m: (a + F.coalesce(m["total"], F.lit(0))).cast(money)).alias("total_order_value"),
            F.aggregate("_orders", F.lit(0).cast("long"), lambda a, m: a + m["n"]).alias("order_count"),
            F.array_max(F.transform("_orders", lambda m: m["last"])).alias("last_order_date"))
        # structs named like the tables, so that the join conditions of the spec can be evaluated for every date
        joined = dated.withColumn("_orders", until("_orders")).select(
            "run_date", F.struct(*[status.alias(c) if c == "status" else F.col(c) for c in customers.columns]).alias(entity),
            F.when(F.size("_orders") > 0, measures).alias(step.table), *kept)
        joined = joined.withColumn("_match", F.expr(" AND ".join(f"({c})" for c in step.conditions)))
        child = {c: F.when(F.col("_match"), F.col(f"{step.table}.{c}")) for c in ("total_order_value", "order_count", "last_order_date")}
        return joined.select(f"{entity}.*", "run_date", F.coalesce(child["total_order_value"], F.lit(0).cast(money)).alias("total_order_value"),
                             F.coalesce(child["order_count"], F.lit(0).cast("long")).alias("order_count"),
                             child["last_order_date"].alias("last_order_date"),
                             F.datediff("run_date", child["last_order_date"]).alias("days_since_last_order"), *kept)

    each_date = F.posexplode(dates).alias("_k", "run_date")
    if not as_known:
        return measured(entries(False).select("*", each_date))
    # merged, since the entries may be far larger than the customer table, by which Spark would judge them
    now = entries(False).select("customer_id", F.struct("*").alias("_now")).hint("merge")
    known = measured(entries(True).join(now, "customer_id").select("*", each_date), "_k", "_now")
    row = [c for c in known.columns if c not in ("_k", "_now")]
    restated = measured(known.select(F.struct(*row).alias("_known"), "run_date", "_k", "_now.*"), "_known")
    return restated.select("_known.*", F.struct(*row).alias("restated"))


def label_periods(labelled: DataFrame, key: str, date: str, label: str) -> DataFrame:
    """Join neighbouring dates of a key that have the same label: key, valid_from, valid_to and the label."""
    in_order = Window.partitionBy(key).orderBy(date)
    starts = (~F.col(label).eqNullSafe(F.lag(label).over(in_order)) | (F.row_number().over(in_order) == 1)).cast("int")
    numbered = labelled.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(in_order))
    return numbered.groupBy(key, "_period").agg(F.min(date).alias("valid_from"), F.max(date).alias("valid_to"),
                                                F.any_value(label).alias(label)).drop("_period")


def _dated_labels(spark: SparkSession, data_dir: str, scenario: str, run_dates: Sequence[str], as_known: bool = False) -> DataFrame:
    """A scenario's dataset and labels as of each run date.

    With ``as_known``, value_reported and label_reported are the customer's total and label from
    what had arrived by the run date. Rules with window functions would mix the dates and are refused.
    """
    engine = load_engine(spark, data_dir)
    definition = engine.scenario(scenario)
    spec = engine.dataset_spec(definition.dataset)
    for rule in definition.rules:
        if rule.condition and re.search(r"\bover\s*\(", rule_sql(rule), re.IGNORECASE):
            raise ValueError(f"rule {rule.rule_id!r} has a window function, which cannot be dated")
    dataset = dataset_history(spec, dataset_sources(spark, data_dir, spec), load(spark, data_dir, "status_changes"), run_dates, as_known)
    if as_known:
        reported = label_scenario(dataset, definition, engine.default_label).frame
        dataset = reported.select("restated.*", F.col("total_order_value").alias("value_reported"), F.col("classification").alias("label_reported"))
    return label_scenario(dataset, definition, engine.default_label).frame


def monthly_label_history(spark: SparkSession, data_dir: str, scenario: str = "high_value_customers",
                          run_dates: Sequence[str] = MONTH_ENDS, table: str = "rowlabel_label_history") -> DataFrame:
    """The periods in which each customer held each label, had the scenario run at every past month end.

    The history is saved as a catalog table and returned.
    """
    labelled = _dated_labels(spark, data_dir, scenario, run_dates)
    periods = label_periods(labelled.select("customer_id", "run_date", "classification"), "customer_id", "run_date", "classification")
    save_table(periods, table, path=fresh_path(spark, "label-history"))
    return spark.table(table)


def label_restatement_report(spark: SparkSession, data_dir: str, scenario: str = "high_value_customers",
                             run_dates: Sequence[str] = MONTH_ENDS) -> DataFrame:
    """Customers whose total or label of a past month end has changed since, because data arrived late.

    Each month end is labelled from what had arrived by then and from what is known now; only
    customers for whom the two differ give a row.
    """
    labelled = _dated_labels(spark, data_dir, scenario, run_dates, as_known=True)
    changed = (F.col("value_reported") != F.col("total_order_value")) | (F.col("label_reported") != F.col("classification"))
    values = F.struct("value_reported", F.col("total_order_value").alias("value_restated"), "label_reported", F.col("classification").alias("label_restated"))
    # Spark would move a filter below the steps that work out totals and labels, and so work them out twice
    return labelled.select("customer_id", "run_date", F.inline(F.when(changed, F.array(values))))


def label_outcome_report(spark: SparkSession, data_dir: str, scenarios: Sequence[str] = CUSTOMER_SCENARIOS,
                         labelled_on: str = "2024-05-11", until: str = "2024-11-11") -> DataFrame:
    """What customers ordered after they got a label, per scenario and label.

    Customers are labelled as of ``labelled_on``, with the status they had then; the outcome is
    their orders after that day up to ``until``. The scenarios must share one dataset.
    """
    engine = load_engine(spark, data_dir)
    definitions = {name: engine.scenario(name) for name in scenarios}
    names = {d.dataset for d in definitions.values()}
    if len(names) != 1:
        raise ValueError(f"the scenarios use different datasets: {sorted(names)}")
    spec = engine.dataset_spec(names.pop())
    sources = dataset_sources(spark, data_dir, spec)
    # written, as rules that compare with a segment's average read it twice
    dataset = materialize(dataset_history(spec, sources, load(spark, data_dir, "status_changes"), [labelled_on]), spark, "past-dataset")
    labels = label_each_scenario(dataset, {n: (d.rules, d.conditions) for n, d in definitions.items()}, default=engine.default_label)
    day = F.to_date("order_ts")
    orders = latest_versions(load(spark, data_dir, "purchase_orders").select("order_id", "customer_id", "order_ts", "amount", "ingested_at"))
    later = (orders.where((day > F.lit(labelled_on).cast("date")) & (day <= F.lit(until).cast("date")) & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").alias("value"), F.lit(True).alias("ordered")))
    return labels.join(later, "customer_id", "left").groupBy("scenario", "classification").agg(
        F.count("*").alias("customers"), F.count_if("ordered").alias("ordering_customers"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("later_value"))


# Reference SQL (DuckDB dialect) that states exactly what the jobs return.

INACTIVE_ACCOUNT_ORDERS_SQL = """
WITH current_orders AS (
  SELECT DISTINCT order_id, customer_id, order_ts, amount FROM purchase_orders
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
dated AS (
  SELECT o.*, lower(trim(c.new_status)) AS status_then, c.changed_at AS status_since
  FROM current_orders o JOIN status_changes c ON o.customer_id = c.customer_id AND c.changed_at <= o.order_ts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.changed_at DESC, c.recorded_at DESC, c.change_id DESC) = 1)
SELECT order_id, customer_id, order_ts, amount, status_then, status_since
FROM dated WHERE status_then IN ('inactive', 'closed', 'suspended')
"""

SNAPSHOT_CHANGE_LOG_SQL = """
WITH days AS (SELECT ds_partition_dt AS day, lag(ds_partition_dt) OVER (ORDER BY ds_partition_dt) AS before
              FROM (SELECT DISTINCT ds_partition_dt FROM status_snapshots)),
daily AS (
  SELECT id, ds_partition_dt AS day, ds_record_status AS status FROM status_snapshots
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY loaded_at DESC, ds_record_status DESC NULLS LAST) = 1),
here AS (SELECT id, day, before, status FROM daily JOIN days USING (day)),
was AS (SELECT id, d.day, status FROM daily JOIN days d ON daily.day = d.before)
SELECT id, day AS change_date,
       CASE WHEN w.id IS NULL THEN 'added' WHEN h.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       w.status AS status_before, h.status AS status_after
FROM (SELECT *, true AS found FROM here) h FULL JOIN (SELECT *, true AS found FROM was) w USING (id, day)
WHERE h.found IS NULL OR w.found IS NULL OR h.status IS DISTINCT FROM w.status
"""



def _dated_labels_sql(as_known: bool = False) -> str:
    """Every customer's total and label at every month end."""
    ordered, changed = (" AND CAST(ingested_at AS DATE) <= d", " AND CAST(recorded_at AS DATE) <= d") if as_known else ("", "")
    return f"""
SELECT customer_id, d, total, CASE WHEN growing THEN 'Growing Customer' WHEN high AND idle > 365 THEN 'Lapsed High Value'
                                   WHEN high THEN 'High Value Customer' ELSE 'Unclassified' END AS classification
FROM (
  SELECT *, total BETWEEN 3000 AND 8000 AND n >= 20 AS growing,
         (total > 8000 AND n > 40) OR total > 20000 AND n > 0 OR (segment = 'A' AND n > 80) AS high
  FROM (
    WITH dates AS (SELECT CAST(last_day(m) AS DATE) AS d FROM range(DATE '2022-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) t(m)),
    dated_orders AS (
      SELECT DISTINCT d, order_id, customer_id, CAST(order_ts AS DATE) AS day, amount
      FROM purchase_orders JOIN dates ON CAST(order_ts AS DATE) <= d{ordered} WHERE customer_id IS NOT NULL
      QUALIFY rank() OVER (PARTITION BY d, order_id ORDER BY ingested_at DESC) = 1),
    totals AS (SELECT customer_id, d, sum(amount) AS total, count(*) AS n, max(day) AS last FROM dated_orders GROUP BY ALL),
    statuses AS (
      SELECT customer_id, d, new_status FROM status_changes JOIN dates ON CAST(changed_at AS DATE) <= d{changed}
      QUALIFY row_number() OVER (PARTITION BY customer_id, d ORDER BY changed_at DESC, recorded_at DESC, change_id DESC) = 1)
    SELECT c.customer_id, d, c.segment, coalesce(total, 0) AS total, coalesce(n, 0) AS n, datediff('day', last, d) AS idle
    FROM customer_master c CROSS JOIN dates LEFT JOIN statuses s USING (customer_id, d)
    LEFT JOIN totals t ON t.customer_id = c.customer_id AND t.d = dates.d AND lower(trim(s.new_status)) = 'active'))
"""


MONTHLY_LABEL_HISTORY_SQL = f"""
WITH parts AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d)
                         - row_number() OVER (PARTITION BY customer_id, classification ORDER BY d) AS part FROM ({_dated_labels_sql()}))
SELECT customer_id, min(d) AS valid_from, max(d) AS valid_to, classification
FROM parts GROUP BY customer_id, classification, part
"""

LABEL_RESTATEMENT_REPORT_SQL = f"""
SELECT customer_id, d AS run_date, a.total AS value_reported, b.total AS value_restated,
       a.classification AS label_reported, b.classification AS label_restated
FROM ({_dated_labels_sql(as_known=True)}) a JOIN ({_dated_labels_sql()}) b USING (customer_id, d)
WHERE a.total <> b.total OR a.classification <> b.classification
"""

LABEL_OUTCOME_REPORT_SQL = f"""
WITH statuses AS (
  SELECT customer_id, new_status FROM status_changes WHERE CAST(changed_at AS DATE) <= DATE '2024-05-11'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, recorded_at DESC, change_id DESC) = 1),
past AS (
  SELECT r.* REPLACE (s.new_status AS status,
                      if(lower(trim(s.new_status)) = 'active', total_order_value, 0) AS total_order_value,
                      if(lower(trim(s.new_status)) = 'active', order_count, 0) AS order_count,
                      if(lower(trim(s.new_status)) = 'active', days_since_last_order, NULL) AS days_since_last_order)
  FROM ({rollup_sql("2024-05-11")}) r LEFT JOIN statuses s USING (customer_id)),
later AS (
  SELECT customer_id, sum(amount) AS value FROM (
    SELECT DISTINCT order_id, customer_id, order_ts, amount FROM purchase_orders
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
  WHERE CAST(order_ts AS DATE) > DATE '2024-05-11' AND CAST(order_ts AS DATE) <= DATE '2024-11-11' GROUP BY customer_id)
SELECT scenario, classification, count(*) AS customers, count(l.customer_id) AS ordering_customers, coalesce(sum(l.value), 0) AS later_value
FROM ({customer_scenarios_sql("past")}) c LEFT JOIN later l USING (customer_id) GROUP BY ALL
"""
