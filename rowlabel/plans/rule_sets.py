"""Jobs on whole rule sets: outputs per rule, what an edit would change, plain configurations."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rules import apply_rules
from ..operators.versions import latest_versions
from ..session import fresh_path, materialize
from ..specs import LABEL_COLUMN, Rule
from ..tables import load, name_tables
from .datasets import build_nested_dataset, load_dataset
from .engine import Engine, load_engine, read_output, run_all_scenarios, run_scenario, write_rule_outputs

log = logging.getLogger("rowlabel.rule_sets")

MATCH_COLUMNS = {"customer_id": "bigint", "segment": "string", "email": "string", "total_order_value": "decimal(28,2)",
                 "last_order_date": "date", "days_since_last_order": "int", "order_id": "bigint", "amount": "decimal(18,2)"}


def stacked(frames: Sequence[DataFrame], columns: Mapping[str, str]) -> DataFrame:
    """Frames one below the other with the given columns and types; those a frame lacks are null."""
    parts = [f.select(*[(F.col(c) if c in f.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]) for f in frames]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def scenario_rule_outputs(spark: SparkSession, data_dir: str, columns: Mapping[str, str] = MATCH_COLUMNS,
                          output_root: str | None = None) -> DataFrame:
    """The rows that every rule with output columns matches, in every configured scenario.

    Each rule has an output of its own; the result stacks them. A dataset is assembled once for
    all scenarios that use it. A scenario without a known dataset is logged and left out.
    """
    engine, root = load_engine(spark, data_dir), output_root or fresh_path(spark, "rule-outputs")
    datasets: dict[str, DataFrame] = {}
    outputs = []
    for name in engine.scenario_names():
        try:
            spec = engine.dataset_spec(engine.scenario(name).dataset)
        except ValueError as exc:
            log.warning("scenario %s failed: %s", name, exc)
            continue
        if spec.name not in datasets:
            datasets[spec.name] = materialize(load_dataset(spark, data_dir, spec, engine.run_date), spark, f"dataset-{spec.name}")
        paths = write_rule_outputs(spark, engine, name, data_dir, root, datasets[spec.name])
        outputs += [spark.read.parquet(path).withColumn("scenario", F.lit(name)) for path in paths.values()]
    wanted = {"scenario": "string", "rule_id": "string", **columns}
    if not outputs:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in wanted.items()))
    return stacked(outputs, wanted)


#: an example of changes to the high-value rules: one condition, one rule less, one more
RULE_EDITS = {
    "change": {"HVC-01": {"condition": "total_order_value > 10000"}},
    "remove": ["HVC-02"],
    "add": [{"rule_id": "HVC-05", "priority": 1, "condition": "order_count >= 60", "classification": "Frequent Buyer"}],
}


def edited_rules(rules: Sequence[Rule], edits: Mapping[str, Any]) -> tuple[Rule, ...]:
    """A copy of a rule set with some rules changed, removed or added.

    Changing or removing a rule that is not there, or adding one that is, is an error.
    """
    held = {r.rule_id: r for r in rules}
    unknown = (set(edits.get("change", {})) | set(edits.get("remove", []))) - set(held)
    if unknown:
        raise ValueError(f"no rule to edit with the id {', '.join(sorted(unknown))}")
    for rule_id, values in edits.get("change", {}).items():
        held[rule_id] = replace(held[rule_id], **values)
    for rule_id in edits.get("remove", []):
        del held[rule_id]
    for values in edits.get("add", []):
        if values["rule_id"] in held:
            raise ValueError(f"there is a rule with the id {values['rule_id']} already")
        held[values["rule_id"]] = Rule.from_dict(values)
    return tuple(held.values())


def rule_change_impact(spark: SparkSession, data_dir: str, scenario: str = "high_value_customers",
                       edits: Mapping[str, Any] = RULE_EDITS) -> DataFrame:
    """Customers and order value that would move between labels if a scenario's rules were edited.

    Both rule sets label the same rows in one pass. One row per pair of labels, unchanged ones included.
    """
    engine = load_engine(spark, data_dir)
    sc = engine.scenario(scenario)
    frame = load_dataset(spark, data_dir, engine.dataset_spec(sc.dataset), engine.run_date)
    for column, rules in (("label_before", sc.rules), ("label_after", edited_rules(sc.rules, edits))):
        labelled = apply_rules(frame, rules, sc.conditions, default=engine.default_label, tie_break="rule_id")
        frame = labelled.frame.withColumnRenamed(LABEL_COLUMN, column)
    return frame.groupBy("label_before", "label_after").agg(
        F.count("*").alias("customers"), F.sum("total_order_value").cast("decimal(28,2)").alias("total_order_value"))


#: a configuration that needs no definition tables: scenarios are a list and hold their rules
PLAIN_CONFIG: dict[str, Any] = {
    "global": {"run_date": "2024-11-11"},
    "datasets": {"customer_orders": {
        "base_table": "customer_rollup",
        "tables": [{"name": "customer_master", "ftype": "table"}, {"name": "purchase_orders", "ftype": "table"}],
        "joins": [{"table": "purchase_orders", "type": "left", "conditions": [
            "customer_master.customer_id = purchase_orders.customer_id", "customer_master.status = 'active'"]}]}},
    "scenarios": [
        {"name": "high_value_customers", "dataset": "customer_orders",
         "output": {"mode": "overwrite", "format": "parquet", "columns": ["customer_id", "customer_name", "total_order_value", "classification"]},
         "rules": [{"name": "high value", "rule_id": "HV001", "priority": 10, "classification": "High Value Customer",
                    "condition": "(total_order_value > 10000 AND order_count > 5) OR total_order_value > 50000",
                    "operators": [{"type": "range", "column": "total_order_value", "min": 10000}]}]},
        {"name": "inactive_customers", "dataset": "customer_orders",
         "output": {"mode": "overwrite", "format": "parquet", "columns": ["customer_id", "customer_name", "last_order_date", "classification"]},
         "rules": [{"name": "inactive", "rule_id": "IC001", "priority": 5, "classification": "Inactive Customer",
                    "condition": "days_since_last_order > 365 AND order_count < 20",
                    "operators": [{"type": "count", "column": "order_count", "max": 20}]}]},
    ],
}

LABELLED_COLUMNS = {"scenario": "string", "customer_id": "bigint", "customer_name": "string", "total_order_value": "decimal(28,2)",
                    "last_order_date": "date", "classification": "string"}


def plain_config_scenarios_job(spark: SparkSession, data_dir: str, config: Mapping[str, Any] = PLAIN_CONFIG,
                               columns: Mapping[str, str] = LABELLED_COLUMNS, output_root: str | None = None) -> DataFrame:
    """Run all scenarios of a plain configuration on catalog tables and stack their outputs.

    The tables of the data folder are named in the session's catalog first. A scenario that fails
    ends the job, once all others have run.
    """
    engine = Engine(dict(config))
    name_tables(spark, data_dir, *{t for name in config["datasets"] for t in engine.dataset_spec(name).catalog.values()})
    runs = run_all_scenarios(spark, engine, data_dir, output_root or fresh_path(spark, "plain-config"))
    failed = [f"{r.scenario}: {r.error}" for r in runs if not r.succeeded]
    if failed:
        raise RuntimeError("; ".join(failed))
    outputs = [(r.scenario, engine.scenario(r.scenario).output, r) for r in runs]
    return stacked([read_output(spark, r, o.format, o.columns).withColumn("scenario", F.lit(name)) for name, o, r in outputs], columns)


#: current orders with their customer, account and amount band, and the rules that screen them
SCREENING_CONFIG: dict[str, Any] = {
    "datasets": {"order_context": {
        "base_table": "o",
        "tables": ["o", "c", "f", "b"],
        "joins": [
            {"table": "c", "type": "left", "conditions": ["o.customer_id = c.customer_id"]},
            {"table": "f", "type": "left", "conditions": ["c.customer_id = f.customer_id"]},
            {"table": "b", "type": "left", "conditions": ["o.amount >= coalesce(b.lower_bound, o.amount)",
                                                          "(o.amount < b.upper_bound OR b.upper_bound IS NULL)"]}]}},
    "scenarios": {"order_screening": {
        "dataset": "order_context",
        "output": {"columns": ["o.order_id", "o.customer_id", "c.segment", "b.band_name", "classification"]},
        "rules": [
            {"rule_id": "above_balance", "priority": 40, "condition": "o.amount > f.average_balance", "classification": "Above Balance"},
            {"rule_id": "large_order", "priority": 30, "condition": "b.lower_bound >= 2000", "classification": "Large Order"},
            {"rule_id": "minor", "priority": 20, "condition": "c.age < 18", "classification": "Minor"},
            {"rule_id": "unknown_customer", "priority": 10, "condition": "c.customer_id IS NULL", "classification": "Unknown Customer"}]}},
}


def order_screening_job(spark: SparkSession, data_dir: str, config: Mapping[str, Any] = SCREENING_CONFIG,
                        scenario: str = "order_screening", output_root: str | None = None) -> DataFrame:
    """Every current order labelled by rules that also look at its customer, account and amount band.

    The scenario's output is written and read back.
    """
    engine = Engine(dict(config))
    sources = {
        "o": latest_versions(load(spark, data_dir, "purchase_orders").select("order_id", "customer_id", "amount", "ingested_at")),
        "c": load(spark, data_dir, "customer_master").select("customer_id", "segment", "age"),
        "f": load(spark, data_dir, "account_features").dropDuplicates().select("customer_id", "average_balance"),
        "b": load(spark, data_dir, "amount_bands")}
    dataset = build_nested_dataset(engine.dataset_spec(engine.scenario(scenario).dataset), sources)
    run = run_scenario(spark, engine, scenario, data_dir, output_root or fresh_path(spark, "screening"), dataset)
    return read_output(spark, run, engine.scenario(scenario).output.format, None)


# Reference SQL (DuckDB dialect) that states exactly what the jobs return.

ORDER_SCREENING_JOB_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, amount FROM purchase_orders
           QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
SELECT o.order_id, o.customer_id, c.segment, b.band_name,
       CASE WHEN c.customer_id IS NULL THEN 'Unknown Customer' WHEN c.age < 18 THEN 'Minor'
            WHEN b.lower_bound >= 2000 THEN 'Large Order' WHEN o.amount > f.average_balance THEN 'Above Balance'
            ELSE 'Unclassified' END AS classification
FROM o LEFT JOIN customer_master c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT * FROM account_features) f ON c.customer_id = f.customer_id
LEFT JOIN amount_bands b ON o.amount >= coalesce(b.lower_bound, o.amount) AND (b.upper_bound IS NULL OR o.amount < b.upper_bound)
"""

_ROLLUP = """
per_order AS (
  SELECT customer_id, order_id, amount, CAST(order_ts AS DATE) AS day FROM purchase_orders
  WHERE customer_id IS NOT NULL AND CAST(order_ts AS DATE) <= DATE '2024-11-11'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
totals AS (SELECT customer_id, sum(amount) AS total, count(*) AS n, max(day) AS last FROM per_order GROUP BY ALL),
d AS (
  SELECT c.*, CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total_order_value, coalesce(n, 0) AS order_count, last AS last_order_date,
         CAST(date_diff('day', last, DATE '2024-11-11') AS INTEGER) AS days_since_last_order
  FROM customer_master c LEFT JOIN totals t ON c.customer_id = t.customer_id AND {active})"""
_ACTIVE = _ROLLUP.format(active="lower(trim(c.status)) = 'active'")
_IS_HIGH = "((total_order_value > 8000 AND order_count > 40) OR total_order_value > 20000)"
_IS_VIP = "(total_order_value > 20000 OR segment = 'A' AND order_count > 80) AND order_count > 0"
_IS_GROWING = "total_order_value BETWEEN 3000 AND 8000 AND order_count >= 20"
_LAPSED = "days_since_last_order > 365"

RULE_CHANGE_IMPACT_SQL = f"""
WITH {_ACTIVE},
labels AS (
  SELECT total_order_value,
         CASE WHEN {_IS_GROWING} THEN 'Growing Customer'
              WHEN {_IS_HIGH} OR {_IS_VIP} THEN CASE WHEN {_LAPSED} THEN 'Lapsed High Value' ELSE 'High Value Customer' END
              ELSE 'Unclassified' END AS label_before,
         CASE WHEN order_count >= 60 THEN 'Frequent Buyer'
              WHEN total_order_value > 10000 OR {_IS_VIP} THEN CASE WHEN {_LAPSED} THEN 'Lapsed High Value' ELSE 'High Value Customer' END
              ELSE 'Unclassified' END AS label_after
  FROM d)
SELECT label_before, label_after, count(*) AS customers, CAST(sum(total_order_value) AS DECIMAL(28,2)) AS total_order_value
FROM labels GROUP BY ALL
"""


def _matches(scenario: str, rule_id: str, source: str, condition: str, *columns: str) -> str:
    held = ", ".join(c if c in columns else f"CAST(NULL AS {t})" for c, t in MATCH_COLUMNS.items())
    return f"SELECT '{scenario}' AS scenario, '{rule_id}' AS rule_id, {held} FROM {source} WHERE {condition}"


SCENARIO_RULE_OUTPUTS_SQL = f"""
WITH {_ACTIVE},
w AS (SELECT *, avg(total_order_value) OVER (PARTITION BY segment) AS usual FROM d),
matches(scenario, rule_id, {', '.join(MATCH_COLUMNS)}) AS (
""" + "\nUNION ALL ".join([
    _matches("high_value_customers", "HVC-01", "d", _IS_HIGH, "customer_id", "total_order_value"),
    _matches("high_value_customers", "HVC-03", "d", _IS_VIP, "customer_id"),
    _matches("high_value_customers", "HVC-04", "d", f"({_IS_HIGH} OR {_IS_VIP}) AND NOT coalesce({_IS_GROWING}, false) AND {_LAPSED}",
             "customer_id", "days_since_last_order"),
    _matches("inactive_customers", "INA-01", "d", f"{_LAPSED} AND order_count < 10", "customer_id", "last_order_date"),
    _matches("churn_watch", "CHW-02", "w", "total_order_value < 0.5 * usual", "customer_id", "segment", "total_order_value"),
    _matches("churn_watch", "CHW-03", "d", "NOT regexp_matches(email, '^[^@ ]+@[^@ ]+$') OR email IS NULL", "customer_id", "email"),
    _matches("order_risk", "ORK-01", "purchase_orders", "amount < 0", "order_id", "amount"),
    _matches("order_risk", "ORK-02", "purchase_orders", "amount >= 50000", "order_id", "amount"),
    _matches("order_risk", "ORK-04", "purchase_orders", "customer_id IS NULL", "order_id"),
]) + """)
SELECT * FROM matches
"""

PLAIN_CONFIG_SCENARIOS_JOB_SQL = f"""
WITH {_ROLLUP.format(active="c.status = 'active'")}
SELECT 'high_value_customers' AS scenario, customer_id, customer_name, total_order_value, CAST(NULL AS DATE) AS last_order_date,
       CASE WHEN (total_order_value > 10000 AND order_count > 5) OR total_order_value > 50000
            THEN 'High Value Customer' ELSE 'Unclassified' END AS classification FROM d
UNION ALL
SELECT 'inactive_customers', customer_id, customer_name, NULL, last_order_date,
       CASE WHEN {_LAPSED} AND order_count < 20 THEN 'Inactive Customer' ELSE 'Unclassified' END FROM d
"""
