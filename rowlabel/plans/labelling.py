"""Labelling jobs over a data folder: the customer rollup and rule semantics.

Each function reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame; none collects rows. Rule definitions read from ``rule_defs`` and
``condition_defs`` are metadata and are read into the Spark driver.
"""

from __future__ import annotations

import logging
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bands
from ..operators.joins import join_on_sql
from ..operators.rollup import entity_rollup as _entity_rollup, with_group_stats
from ..operators.rules import (Labelled, add_named_conditions, apply_rules, classify_default as _default, sql_literal,
                               classify_rule as _rule, rule_outputs)
from ..operators.select import select_output_columns
from ..sources.config_table import conditions_from_table, config_from_table, rules_from_table
from ..sources.readers import bind_sources
from ..specs import DEFAULT_LABEL, DatasetSpec, NamedCondition, Rule
from ..tables import load, table_path
from .datasets import load_dataset

log = logging.getLogger("rowlabel.labelling")

RUN_DATE = "2024-11-11"
ROLLUP_COLUMNS = ("customer_id", "customer_name", "segment", "status", "email")

#: the high-value rule used by several examples
HIGH_VALUE_CONDITION = "(total_order_value > 8000 AND order_count > 40) OR total_order_value > 20000"

#: four overlapping example rules: (rule_id, priority, condition, label)
PRIORITY_RULES = (
    Rule("R1", "total_order_value > 8000", "High Value", 10),
    Rule("R2", "days_since_last_order > 365", "Inactive", 5),
    Rule("R3", "order_count = 0", "Never Ordered", 5),
    Rule("R4", "status IS NULL", "Unknown Status", None),
)


def entity_rollup(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """One row per customer with total order value, order count, last order date
    and days since the last order, as of ``as_of``; orders counted once per
    order id at their latest delivered version."""
    customers = load(spark, data_dir, "customer_master").select(*ROLLUP_COLUMNS)
    return _entity_rollup(customers, load(spark, data_dir, "purchase_orders"), as_of)


def _labelled(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "classification")


def classify_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer labelled 'Unclassified', replacing whatever label it held."""
    customers = load(spark, data_dir, "customer_master").withColumn("classification", F.col("status"))
    return _labelled(_default(customers))


def classify_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rule: 'High Value Customer' where the high-value condition is true."""
    df = _default(entity_rollup(spark, data_dir))
    return _labelled(_rule(df, HIGH_VALUE_CONDITION, "High Value Customer"))


def classify_priority(spark: SparkSession, data_dir: str, resolution: str = "last_match") -> DataFrame:
    """Four overlapping rules applied by descending priority; the last applied
    matching rule wins (``resolution='first_match'``: the highest wins)."""
    out = apply_rules(entity_rollup(spark, data_dir), PRIORITY_RULES, resolution=resolution)
    return _labelled(out.frame)


def classify_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rules where the highest-priority matching rule wins."""
    return classify_priority(spark, data_dir, resolution="first_match")


def classify_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second rule reads the label set by the first and refines it."""
    rules = (Rule("high_value", HIGH_VALUE_CONDITION, "High Value Customer"),
             Rule("lapsed", "classification = 'High Value Customer' AND days_since_last_order > 365",
                  "Lapsed High Value"))
    return _labelled(apply_rules(entity_rollup(spark, data_dir), rules).frame)


def skip_invalid_labelling(spark: SparkSession, data_dir: str, scenario: str = "inactive_customers") -> Labelled:
    """A scenario's stored rules on the customer rollup; rules that do not parse
    or resolve are skipped and listed in ``.skipped``."""
    rules = rules_from_table(load(spark, data_dir, "rule_defs"), scenario)
    return apply_rules(entity_rollup(spark, data_dir), rules, tie_break="rule_id")


def classify_skip_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels from the stored inactive-customer rules, invalid ones skipped."""
    return _labelled(skip_invalid_labelling(spark, data_dir).frame)


def classify_rule_outputs(spark: SparkSession, data_dir: str, rule_id: str = "HVC-01",
                          scenario: str = "high_value_customers") -> DataFrame:
    """Rows matching one stored rule, with its rule id and its output columns."""
    rules = rules_from_table(load(spark, data_dir, "rule_defs"), scenario)
    conds = conditions_from_table(load(spark, data_dir, "condition_defs"), scenario)
    traced = apply_rules(entity_rollup(spark, data_dir), rules, conds, tie_break="rule_id",
                         trace=True, keep_conditions=True)
    outs = rule_outputs(traced)
    if rule_id not in outs:
        raise ValueError(f"rule {rule_id!r} lists no output columns or was skipped")
    return outs[rule_id]


def classify_bands(spark: SparkSession, data_dir: str, cuts: Sequence[int] = (18, 65),
                   names: Sequence[str] = ("Minor", "Adult", "Senior")) -> DataFrame:
    """Age bands by ascending cut points; NULL age stays NULL, values unchecked."""
    return load(spark, data_dir, "customer_master").select(
        "customer_id", bands("age", cuts, names).alias("age_group"))


def named_conditions(spark: SparkSession, data_dir: str, scenario: str = "high_value_customers") -> DataFrame:
    """A scenario's named conditions as three-valued boolean columns."""
    conds = conditions_from_table(load(spark, data_dir, "condition_defs"), scenario)
    df, added, _ = add_named_conditions(entity_rollup(spark, data_dir), conds, strict=True)
    return df.select("customer_id", *added)


def customer_orders(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The configured ``customer_orders`` dataset (rollup of active customers)."""
    config = config_from_table(load(spark, data_dir, "engine_config"))
    spec = DatasetSpec.from_dict("customer_orders", config["datasets"]["customer_orders"])
    run_date = as_of or config.get("global", {}).get("run_date") or RUN_DATE
    return load_dataset(spark, data_dir, spec, run_date)


def classify_from_rule_tables(spark: SparkSession, data_dir: str, scenario: str = "churn_watch") -> DataFrame:
    """Label the customer_orders dataset with one scenario's stored rules and
    named conditions (skipped rules are logged)."""
    return _labelled(table_labelling(spark, data_dir, scenario).frame)


def table_labelling(spark: SparkSession, data_dir: str, scenario: str, dataset: DataFrame | None = None,
                    trace: bool = False) -> Labelled:
    """Apply a scenario's stored rules and conditions to ``dataset``
    (default: customer_orders)."""
    df = dataset if dataset is not None else customer_orders(spark, data_dir)
    rules = rules_from_table(load(spark, data_dir, "rule_defs"), scenario)
    conds = conditions_from_table(load(spark, data_dir, "condition_defs"), scenario)
    return apply_rules(df, rules, conds, tie_break="rule_id", trace=trace)


CUSTOMER_SCENARIOS = ("high_value_customers", "inactive_customers", "churn_watch")


def label_columns(df: DataFrame, scenarios: dict[str, tuple[Sequence[Rule], Sequence[NamedCondition]]],
                  prefix: str = "__label_", default: str = DEFAULT_LABEL) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Add one label column per scenario (``<prefix><i>``) in a single pass.

    Returns the frame and ``(scenario, column)`` pairs. A scenario that cannot be
    labelled raises.
    """
    cols: list[tuple[str, str]] = []
    frame = df
    for name, (rules, conds) in scenarios.items():
        out = apply_rules(frame, rules, conds, default=default, tie_break="rule_id")
        column = f"{prefix}{len(cols)}"
        frame = out.frame.withColumnRenamed("classification", column)
        cols.append((name, column))
    return frame, cols


def label_each_scenario(df: DataFrame, scenarios: dict[str, tuple[Sequence[Rule], Sequence[NamedCondition]]],
                        key: str = "customer_id", default: str = DEFAULT_LABEL) -> DataFrame:
    """Label one input once per scenario and stack the results.

    Each scenario's label is computed as its own column in a single pass over
    the input, then ``stack`` turns the columns into one row per scenario and
    input row: N scenarios give N times the rows, no deduplication. A scenario
    that cannot be labelled raises.
    """
    frame, cols = label_columns(df, scenarios, default=default)
    if not cols:
        raise ValueError("no scenario could be labelled")
    pairs = ", ".join(f"{sql_literal(n)}, `{c}`" for n, c in cols)
    return frame.select(key, F.expr(f"stack({len(cols)}, {pairs}) AS (scenario, classification)"))


def union_scenarios(spark: SparkSession, data_dir: str, names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """The customer rollup labelled by each customer scenario, stacked.

    A scenario that Spark cannot analyse is logged and left out."""
    rule_defs, cond_defs = load(spark, data_dir, "rule_defs"), load(spark, data_dir, "condition_defs")
    scen = {n: (rules_from_table(rule_defs, n), conditions_from_table(cond_defs, n)) for n in names}
    rollup, valid = entity_rollup(spark, data_dir), {}
    for name, definition in scen.items():
        try:
            label_columns(rollup, {name: definition})
        except AnalysisException as exc:
            log.warning("left out scenario %s: %s", name, exc)
        else:
            valid[name] = definition
    return label_each_scenario(rollup, valid)


def expr_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules and join conditions built from string, date, math and JSON functions, over every order row.

    An order is recently active if its customer is active and it is at most 30 days older than
    the configured run date, which the configuration holds as JSON text.
    """
    rules = (
        Rule("recent_active", "customer_is_active AND is_recent", "Recent Active"),
        Rule("tiny_amount", "abs(amount) < 10", "Tiny Amount"),
        Rule("weekend_web", "dayofweek(order_ts) IN (1, 7) AND lower(trim(channel)) = 'web'", "Weekend Web"),
        Rule("long_note", "char_length(note) > 1000", "Long Note"),
        Rule("legacy_status", "lower(trim(order_status)) = 'canceled'", "Legacy Status"),
    )
    customers = load(spark, data_dir, "customer_master").select("customer_id", "status", F.lit(True).alias("customer_is_active"))
    settings = load(spark, data_dir, "engine_config").where("category = 'global' AND key = 'run_date'").select("value", F.lit(True).alias("is_recent"))
    joined = join_on_sql(load(spark, data_dir, "purchase_orders").alias("o"), customers.alias("c"),
                         ["o.customer_id = c.customer_id", "lower(trim(c.status)) = 'active'"])
    joined = join_on_sql(joined, settings.alias("g"), [
        "datediff(try_cast(from_json(concat('[', g.value, ']'), 'array<string>')[0] AS date), to_date(o.order_ts)) BETWEEN 0 AND 30"])
    return apply_rules(joined.select("o.*", "customer_is_active", "is_recent"), rules, strict=True).frame.select(
        "order_id", "ingested_at", "classification")


def expr_window_subquery(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Rules holding a window average per segment and an IN subquery over the
    status snapshots (bound as a session view so rule text can name it)."""
    bind_sources(spark, [("status_snapshots", "file", table_path(data_dir, "status_snapshots"))],
                 register_views=True)
    rules = (
        Rule("below_avg", "total_order_value < 0.5 * avg(total_order_value) OVER (PARTITION BY segment)",
             "Below Segment Average"),
        Rule("deleted", "customer_id IN (SELECT id FROM status_snapshots WHERE ds_record_status = 0 "
                        f"AND ds_partition_dt = DATE'{run_date}')", "Deleted Record"),
    )
    return _labelled(apply_rules(entity_rollup(spark, data_dir), rules, strict=True).frame)


def segment_average_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Below Segment Average' where a customer's total is under half its
    segment's average total (NULL segment a group of its own), with the
    average attached by a grouped aggregation instead of a window, so a
    segment holding most customers is no single task."""
    df = with_group_stats(entity_rollup(spark, data_dir), ["segment"],
                          {"segment_avg_total": F.avg("total_order_value")})
    rules = (Rule("below_avg", "total_order_value < 0.5 * segment_avg_total", "Below Segment Average"),)
    return _labelled(apply_rules(df, rules, strict=True).frame)


def select_output_columns_job(spark: SparkSession, data_dir: str, scenario: str = "churn_watch") -> DataFrame:
    """A scenario's labels trimmed to its configured output columns, in order."""
    config = config_from_table(load(spark, data_dir, "engine_config"))
    columns = config["scenarios"][scenario]["output"]["columns"]
    return select_output_columns(table_labelling(spark, data_dir, scenario).frame, columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views named like the tables) that
# states exactly what the jobs above return; the tests compare both.

def rollup_sql(as_of: str = RUN_DATE, active_only: bool = False, all_columns: bool = False) -> str:
    cols = ("c.*" if all_columns else "c.customer_id, c.customer_name, c.segment, c.status, c.email")
    active = " AND lower(trim(c.status)) = 'active'" if active_only else ""
    return f"""
WITH per_order AS (
  SELECT customer_id, order_id, amount, CAST(order_ts AS DATE) AS order_date
  FROM purchase_orders
  WHERE customer_id IS NOT NULL AND CAST(order_ts AS DATE) <= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY ingested_at DESC) = 1
), per_customer AS (
  SELECT customer_id, SUM(amount) AS total, COUNT(*) AS n, MAX(order_date) AS last_date
  FROM per_order GROUP BY customer_id
)
SELECT {cols},
       CAST(COALESCE(p.total, 0) AS DECIMAL(28,2)) AS total_order_value,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS order_count,
       p.last_date AS last_order_date,
       CAST(date_diff('day', p.last_date, DATE '{as_of}') AS INTEGER) AS days_since_last_order
FROM customer_master c LEFT JOIN per_customer p ON c.customer_id = p.customer_id{active}
"""


#: one row per customer with its order measures as of the run date
ENTITY_ROLLUP_SQL = rollup_sql()
#: the customer_orders dataset: rollup of active customers, all customer columns
CUSTOMER_ORDERS_SQL = rollup_sql(active_only=True, all_columns=True)

_HV = "((total_order_value > 8000 AND order_count > 40) OR total_order_value > 20000)"

CLASSIFY_DEFAULT_SQL = "SELECT customer_id, 'Unclassified' AS classification FROM customer_master"

CLASSIFY_RULE_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id, CASE WHEN {_HV} THEN 'High Value Customer' ELSE 'Unclassified' END AS classification FROM r
"""

CLASSIFY_PRIORITY_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id, CASE WHEN status IS NULL THEN 'Unknown Status'
                         WHEN order_count = 0 THEN 'Never Ordered'
                         WHEN days_since_last_order > 365 THEN 'Inactive'
                         WHEN total_order_value > 8000 THEN 'High Value'
                         ELSE 'Unclassified' END AS classification FROM r
"""

CLASSIFY_FIRST_MATCH_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id, CASE WHEN total_order_value > 8000 THEN 'High Value'
                         WHEN days_since_last_order > 365 THEN 'Inactive'
                         WHEN order_count = 0 THEN 'Never Ordered'
                         WHEN status IS NULL THEN 'Unknown Status'
                         ELSE 'Unclassified' END AS classification FROM r
"""

CLASSIFY_REFINE_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL}),
l AS (SELECT *, CASE WHEN {_HV} THEN 'High Value Customer' ELSE 'Unclassified' END AS l1 FROM r)
SELECT customer_id, CASE WHEN l1 = 'High Value Customer' AND days_since_last_order > 365
                         THEN 'Lapsed High Value' ELSE l1 END AS classification FROM l
"""

_INACTIVE_CASE = """CASE WHEN days_since_last_order > 365 AND order_count < 10 THEN 'Inactive Customer'
                         WHEN order_count = 0 THEN 'Never Ordered' ELSE 'Unclassified' END"""

CLASSIFY_SKIP_INVALID_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id, {_INACTIVE_CASE} AS classification FROM r
"""

CLASSIFY_RULE_OUTPUTS_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT 'HVC-01' AS rule_id, customer_id, total_order_value FROM r WHERE {_HV}
"""

CLASSIFY_BANDS_SQL = """
SELECT customer_id, CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Minor' WHEN age < 65 THEN 'Adult'
                         ELSE 'Senior' END AS age_group
FROM customer_master
"""

_IS_VIP = "(total_order_value > 20000 OR segment = 'A' AND order_count > 80)"

NAMED_CONDITIONS_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id, {_IS_VIP} AS is_vip, days_since_last_order <= 90 AS is_recent FROM r
"""


def _high_value_case(src: str) -> str:
    first = (f"CASE WHEN total_order_value BETWEEN 3000 AND 8000 AND order_count >= 20 THEN 'Growing Customer' "
             f"WHEN {_HV} THEN 'High Value Customer' "
             f"WHEN {_IS_VIP} AND order_count > 0 THEN 'High Value Customer' ELSE 'Unclassified' END")
    return f"""
SELECT *, CASE WHEN l1 = 'High Value Customer' AND days_since_last_order > 365 THEN 'Lapsed High Value'
               ELSE l1 END AS classification
FROM (SELECT *, {first} AS l1 FROM {src})
"""


def _churn_case() -> str:
    return """CASE WHEN lower(trim(status)) = 'closed' THEN 'Closed'
                   WHEN order_count >= 1 THEN 'Unclassified'
                   WHEN (CASE WHEN order_count = 0 THEN NULL ELSE total_order_value / order_count END) > 400
                        THEN 'Large Basket'
                   WHEN NOT regexp_matches(email, '^[^@ ]+@[^@ ]+$') OR email IS NULL THEN 'Contact Data Issue'
                   WHEN total_order_value < 0.5 * avg(total_order_value) OVER (PARTITION BY segment)
                        THEN 'Below Segment Average'
                   ELSE 'Unclassified' END"""


CLASSIFY_FROM_RULE_TABLES_SQL = f"""
WITH d AS ({CUSTOMER_ORDERS_SQL})
SELECT customer_id, {_churn_case()} AS classification FROM d
"""

SELECT_OUTPUT_COLUMNS_SQL = f"""
WITH d AS ({CUSTOMER_ORDERS_SQL})
SELECT customer_id, segment, status, {_churn_case()} AS classification FROM d
"""


def customer_scenarios_sql(relation: str) -> str:
    """The rows of a relation labelled by each customer scenario, stacked."""
    return f"""
SELECT customer_id, 'high_value_customers' AS scenario, classification FROM ({_high_value_case(relation)})
UNION ALL
SELECT customer_id, 'inactive_customers', {_INACTIVE_CASE} FROM {relation}
UNION ALL
SELECT customer_id, 'churn_watch', {_churn_case()} FROM {relation}
"""


UNION_SCENARIOS_SQL = f"WITH r AS ({ENTITY_ROLLUP_SQL}) {customer_scenarios_sql('r')}"

EXPR_SCALAR_FUNCTIONS_SQL = """
SELECT o.order_id, o.ingested_at,
       CASE WHEN lower(trim(o.order_status)) = 'canceled' THEN 'Legacy Status'
            WHEN length(o.note) > 1000 THEN 'Long Note'
            WHEN dayofweek(o.order_ts) IN (0, 6) AND lower(trim(o.channel)) = 'web' THEN 'Weekend Web'
            WHEN abs(o.amount) < 10 THEN 'Tiny Amount'
            WHEN c.customer_id IS NOT NULL AND g.key IS NOT NULL THEN 'Recent Active'
            ELSE 'Unclassified' END AS classification
FROM purchase_orders o
LEFT JOIN customer_master c ON o.customer_id = c.customer_id AND lower(trim(c.status)) = 'active'
LEFT JOIN (SELECT * FROM engine_config WHERE category = 'global' AND key = 'run_date') g
  ON date_diff('day', CAST(o.order_ts AS DATE), CAST(g.value ->> '$' AS DATE)) BETWEEN 0 AND 30
"""

SEGMENT_AVERAGE_LABELS_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id,
       CASE WHEN total_order_value < 0.5 * avg(total_order_value) OVER (PARTITION BY segment)
            THEN 'Below Segment Average' ELSE 'Unclassified' END AS classification
FROM r
"""

EXPR_WINDOW_SUBQUERY_SQL = f"""
WITH r AS ({ENTITY_ROLLUP_SQL})
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT id FROM status_snapshots WHERE ds_record_status = 0
                                 AND ds_partition_dt = DATE '{RUN_DATE}') THEN 'Deleted Record'
            WHEN total_order_value < 0.5 * avg(total_order_value) OVER (PARTITION BY segment)
                 THEN 'Below Segment Average'
            ELSE 'Unclassified' END AS classification
FROM r
"""
