"""Scenario jobs and rule reports driven by the config and definition tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..operators.rules import (WINNER_COLUMN, apply_rules, check_conditions, check_rules, match_column, sql_literal)
from ..session import fresh_path
from ..sources.config_table import config_from_table, save_config, scenarios_frame
from ..specs import LABEL_COLUMN, NamedCondition
from ..tables import load
from .datasets import build_dataset_by_date, dataset_sources, load_dataset
from .engine import (Engine, ScenarioRun, load_engine, read_output, run_all_scenarios, run_scenario,
                     runs_frame)
from .labelling import CUSTOMER_SCENARIOS, customer_orders, label_columns, label_each_scenario


def scenario_job(spark: SparkSession, data_dir: str, scenario: str, output_root: str | None = None) -> DataFrame:
    """Run one configured scenario and return its written output, read back."""
    engine = load_engine(spark, data_dir)
    root = output_root or fresh_path(spark, "scenarios")
    run = run_scenario(spark, engine, scenario, data_dir, root)
    out = engine.scenario(scenario).output
    return read_output(spark, run, out.format, out.columns)


def high_value_customers_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The high_value_customers scenario: labels written as Parquet, overwriting."""
    return scenario_job(spark, data_dir, "high_value_customers", output_root)


def inactive_customers_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The inactive_customers scenario; its invalid rules are skipped and logged."""
    return scenario_job(spark, data_dir, "inactive_customers", output_root)


def order_risk_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The order_risk scenario over every delivered order row, appended."""
    return scenario_job(spark, data_dir, "order_risk", output_root)


def all_scenarios_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Every configured scenario, one output each; failures are reported per scenario."""
    engine = load_engine(spark, data_dir)
    root = output_root or fresh_path(spark, "scenarios")
    return runs_frame(spark, run_all_scenarios(spark, engine, data_dir, root))


def scenario_restart_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Run all scenarios, stop after ``stop_after``, resume the same run, and
    compare every output with an uninterrupted run.

    One row per scenario: scenario, resumed (finished before the stop),
    rows_written, and equal_to_uninterrupted (same rows, as bags).
    """
    engine = load_engine(spark, data_dir)
    root = fresh_path(spark, "restart")
    run_id = "resumable"
    run_all_scenarios(spark, engine, data_dir, root, run_id=run_id, stop_after=stop_after)
    resumed = run_all_scenarios(spark, engine, data_dir, root, run_id=run_id)
    clean_root = fresh_path(spark, "uninterrupted")
    clean = {r.scenario: r for r in run_all_scenarios(spark, engine, data_dir, clean_root)}
    rows = []
    for r in resumed:
        same = None
        if r.succeeded and clean.get(r.scenario) and clean[r.scenario].succeeded:
            out = engine.scenario(r.scenario).output
            a = read_output(spark, r, out.format, out.columns)
            b = read_output(spark, clean[r.scenario], out.format, out.columns)
            same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((r.scenario, r.resumed, r.rows_written, same))
    return spark.createDataFrame(rows, "scenario string, resumed boolean, rows_written bigint, "
                                       "equal_to_uninterrupted boolean")


def config_scenarios_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario definitions decoded from the config table, one typed row each."""
    return scenarios_frame(load(spark, data_dir, "engine_config"))


def config_table_save(spark: SparkSession, data_dir: str, table: str = "rowlabel_engine_config") -> DataFrame:
    """Save the configuration as a (category, key, value) catalog table twice and
    return the table: one row per (category, key), values as JSON text."""
    config = config_from_table(load(spark, data_dir, "engine_config"))
    path = fresh_path(spark, "config_table")
    save_config(spark, config, table, path)
    return save_config(spark, config, table, path)


def _definition_schema(key: str) -> StructType:
    return StructType([StructField("scenario", StringType(), False), StructField(key, StringType(), False),
                       StructField("valid", BooleanType(), False)])


def _scenario_datasets(spark: SparkSession, data_dir: str, engine: Engine) -> dict[str, DataFrame | None]:
    out: dict[str, DataFrame | None] = {}
    for name in engine.scenario_names():
        try:
            spec = engine.dataset_spec(engine.scenario(name).dataset)
            out[name] = load_dataset(spark, data_dir, spec, engine.run_date)
        except ValueError:
            out[name] = None
    return out


def rule_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule checked against its scenario's dataset columns, the
    label column and the scenario's condition ids; invalid ones would be skipped."""
    engine = load_engine(spark, data_dir)
    datasets = _scenario_datasets(spark, data_dir, engine)
    rows = []
    by_scenario: dict[str, list] = {}
    for r in engine.rule_rows():
        by_scenario.setdefault(r["scenario"], []).append(r)
    for scenario, defs in by_scenario.items():
        sc = engine.scenario(scenario) if scenario in datasets else None
        ds = datasets.get(scenario)
        if ds is None or sc is None:
            rows += [(scenario, d["rule_id"], False) for d in defs]
            continue
        ids = [c.condition_id for c in sc.conditions]
        for chk in check_rules(ds, sc.rules, LABEL_COLUMN, ids):
            rows.append((scenario, chk.rule.rule_id, chk.valid))
    return spark.createDataFrame(rows, _definition_schema("rule_id"))


def condition_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored named condition checked against its scenario's dataset."""
    engine = load_engine(spark, data_dir)
    datasets = _scenario_datasets(spark, data_dir, engine)
    scenarios = sorted({r["scenario"] for r in engine.condition_rows()})
    rows = []
    for scenario in scenarios:
        conds = [NamedCondition.from_dict(c) for c in engine.condition_rows() if c["scenario"] == scenario]
        ds = datasets.get(scenario)
        if ds is None:
            rows += [(scenario, c.condition_id, False) for c in conds]
            continue
        rows += [(scenario, c.condition_id, ok) for c, ok, _ in check_conditions(ds, conds)]
    return spark.createDataFrame(rows, _definition_schema("condition_id"))


def rule_label_summary(spark: SparkSession, data_dir: str,
                       names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """Rows per scenario and label after labelling the customer scenarios.

    All scenarios are labelled in one pass over the dataset and counted in one
    aggregation (combined map-side)."""
    engine = load_engine(spark, data_dir)
    scen = {n: (engine.scenario(n).rules, engine.scenario(n).conditions) for n in names}
    stacked = label_each_scenario(table_dataset(spark, data_dir), scen, default=engine.default_label)
    return stacked.groupBy("scenario", "classification").agg(F.count(F.lit(1)).alias("rows"))


def rule_unclassified_share(spark: SparkSession, data_dir: str,
                            names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """Per customer scenario: rows labelled, rows no valid rule labels (still
    the default label) and their share, to spot rule sets that stopped
    covering the data. All scenarios are labelled in one pass."""
    engine = load_engine(spark, data_dir)
    scen = {n: (engine.scenario(n).rules, engine.scenario(n).conditions) for n in names}
    stacked = label_each_scenario(table_dataset(spark, data_dir), scen, default=engine.default_label)
    unclassified = F.count_if(F.col("classification") == F.lit(engine.default_label))
    return stacked.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("rows"), unclassified.alias("unclassified"),
        (unclassified / F.count(F.lit(1))).cast("double").alias("unclassified_share"))


def table_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer_orders dataset the customer scenarios label."""
    return customer_orders(spark, data_dir)


def trace_each_scenario(dataset: DataFrame, engine: Engine, names: Sequence[str]):
    """Label one dataset with several scenarios in a single pass, keeping each
    scenario's trace: per applied rule a match column ``__s<k>_m<i>`` and the
    winning rule id ``__s<k>_w``. Returns the frame and, per scenario, its
    name, index and :class:`~rowlabel.operators.rules.Labelled` result."""
    frame, info = dataset, []
    for k, n in enumerate(names):
        sc = engine.scenario(n)
        traced = apply_rules(frame, sc.rules, sc.conditions, default=engine.default_label,
                             tie_break="rule_id", trace=True)
        renames = {match_column(i): f"__s{k}_m{i}" for i in range(len(traced.applied))}
        renames[WINNER_COLUMN] = f"__s{k}_w"
        frame = traced.frame.withColumnsRenamed(renames).drop(LABEL_COLUMN)
        info.append((n, k, traced))
    return frame, info


def rule_hit_counts(spark: SparkSession, data_dir: str, names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """Per valid rule: rows its condition matched (as it saw the label) and rows
    whose final label it set. All scenarios are traced in one pass and counted
    in one global aggregation (partial counts per task), so rows are never
    grouped or paired."""
    frame, info = trace_each_scenario(table_dataset(spark, data_dir), load_engine(spark, data_dir), names)
    aggs, stack = [], []
    for n, k, traced in info:
        for i, r in enumerate(traced.applied):
            aggs += [F.count_if(F.col(f"__s{k}_m{i}")).alias(f"m_{k}_{i}"),
                     F.count_if(F.col(f"__s{k}_w") == F.lit(r.rule_id)).alias(f"w_{k}_{i}")]
            stack.append(f"{sql_literal(n)}, {sql_literal(r.rule_id)}, m_{k}_{i}, w_{k}_{i}")
    return frame.agg(*aggs).select(
        F.expr(f"stack({len(stack)}, {', '.join(stack)}) AS (scenario, rule_id, matched, won)"))


def rule_overlap_report(spark: SparkSession, data_dir: str, names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """Pairs of rules of a scenario true on the same rows, with the row count.

    Only valid rules that do not read the label, each evaluated alone. The
    pair counts are conditional counts in one aggregation over the dataset:
    rows are never paired with each other.
    """
    frame, info = trace_each_scenario(table_dataset(spark, data_dir), load_engine(spark, data_dir), names)
    aggs, stack = [], []
    for n, k, traced in info:
        alone = sorted(((i, r) for i, r in enumerate(traced.applied) if r.rule_id not in traced.reads_label),
                       key=lambda x: x[1].rule_id)
        for p, (a, ra) in enumerate(alone):
            for b, rb in alone[p + 1:]:
                name = f"p_{k}_{a}_{b}"
                aggs.append(F.count_if(F.col(f"__s{k}_m{a}") & F.col(f"__s{k}_m{b}")).alias(name))
                stack.append(f"{sql_literal(n)}, {sql_literal(ra.rule_id)}, {sql_literal(rb.rule_id)}, {name}")
    if not stack:
        return spark.createDataFrame([], "scenario string, rule_a string, rule_b string, both_true bigint")
    out = frame.agg(*aggs).select(
        F.expr(f"stack({len(stack)}, {', '.join(stack)}) AS (scenario, rule_a, rule_b, both_true)"))
    return out.where(F.col("both_true") > 0)


def label_change_between_runs(spark: SparkSession, data_dir: str, before: str = "2024-11-04",
                              after: str = "2024-11-11", scenario: str = "high_value_customers") -> DataFrame:
    """Customers whose label differs between two run dates.

    The dataset is built once with measures for both as-of dates (one scan
    and one rollup of the orders); the rows are labelled twice, once with
    each date's measures, and compared in place, with no join between runs.
    """
    engine = load_engine(spark, data_dir)
    sc = engine.scenario(scenario)
    spec = engine.dataset_spec(sc.dataset)
    frame, views = build_dataset_by_date(spec, dataset_sources(spark, data_dir, spec), [before, after])
    for tag, view in (("label_before", views[0]), ("label_after", views[1])):
        current = frame.withColumns({m: F.col(c) for m, c in view.items()})
        out = apply_rules(current, sc.rules, sc.conditions, default=engine.default_label, tie_break="rule_id")
        frame = out.frame.withColumnRenamed(LABEL_COLUMN, tag).drop(*view.keys())
    return frame.where(~F.col("label_before").eqNullSafe(F.col("label_after"))).select(
        "customer_id", "label_before", "label_after")


def scenario_label_drift(spark: SparkSession, data_dir: str, before: str = "2024-11-04",
                         after: str = "2024-11-11", names: Sequence[str] = CUSTOMER_SCENARIOS) -> DataFrame:
    """Per customer scenario and label: rows with that label as of two run
    dates and the change, to watch rule outcomes move over time.

    The shared dataset is built once with measures for both dates; every
    scenario labels the rows once per date as extra columns of the same pass,
    and one aggregation counts them.
    """
    engine = load_engine(spark, data_dir)
    datasets = {engine.scenario(n).dataset for n in names}
    if len(datasets) != 1:
        raise ValueError(f"scenarios {list(names)} do not share one dataset: {sorted(datasets)}")
    spec = engine.dataset_spec(datasets.pop())
    frame, views = build_dataset_by_date(spec, dataset_sources(spark, data_dir, spec), [before, after])
    scen = {n: (engine.scenario(n).rules, engine.scenario(n).conditions) for n in names}
    labels = []
    for tag, view in (("before", views[0]), ("after", views[1])):
        current = frame.withColumns({m: F.col(c) for m, c in view.items()})
        frame, cols = label_columns(current, scen, f"__{tag}_", engine.default_label)
        frame = frame.drop(*view.keys())
        labels += [(n, tag, c) for n, c in cols]
    stack = ", ".join(f"{sql_literal(n)}, '{tag}', `{c}`" for n, tag, c in labels)
    rows = frame.select(F.expr(f"stack({len(labels)}, {stack}) AS (scenario, run, classification)"))
    counts = rows.groupBy("scenario", "classification").agg(
        F.count_if(F.col("run") == "before").alias("rows_before"),
        F.count_if(F.col("run") == "after").alias("rows_after"))
    return counts.withColumn("change", F.col("rows_after") - F.col("rows_before"))


def run_report(runs: Sequence[ScenarioRun]) -> list[tuple[str, bool, int | None]]:
    """Plain tuples of a run, for logs."""
    return [(r.scenario, r.succeeded, r.rows_written) for r in runs]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

def _customer_orders_sql(as_of: str = "2024-11-11") -> str:
    from .labelling import rollup_sql
    return rollup_sql(as_of, active_only=True, all_columns=True)


def _high_value_sql(as_of: str = "2024-11-11") -> str:
    from .labelling import _high_value_case
    return f"WITH d AS ({_customer_orders_sql(as_of)}) {_high_value_case('d')}"


HIGH_VALUE_CUSTOMERS_JOB_SQL = f"""
SELECT customer_id, customer_name, total_order_value, classification FROM ({_high_value_sql()})
"""

INACTIVE_CUSTOMERS_JOB_SQL = f"""
WITH d AS ({_customer_orders_sql()})
SELECT customer_id, customer_name, last_order_date,
       CASE WHEN days_since_last_order > 365 AND order_count < 10 THEN 'Inactive Customer'
            WHEN order_count = 0 THEN 'Never Ordered' ELSE 'Unclassified' END AS classification
FROM d
"""

ORDER_RISK_JOB_SQL = """
SELECT order_id, customer_id, amount,
       CASE WHEN ingested_at > order_ts + INTERVAL 1 DAY THEN 'Late Arrival'
            WHEN amount >= 50000 THEN 'Review Large Order'
            WHEN amount < 0 THEN 'Refund'
            WHEN customer_id IS NULL THEN 'Orphan Order'
            ELSE 'Unclassified' END AS classification
FROM purchase_orders
"""

ALL_SCENARIOS_JOB_SQL = """
WITH s AS (SELECT key AS scenario, json_extract_string(value, '$.dataset') AS dataset
           FROM engine_config WHERE category = 'scenarios'),
d AS (SELECT key AS dataset FROM engine_config WHERE category = 'datasets')
SELECT s.scenario, d.dataset IS NOT NULL AS succeeded,
       CAST(CASE WHEN d.dataset IS NULL THEN NULL
                 WHEN s.dataset = 'orders_only' THEN (SELECT count(*) FROM purchase_orders)
                 ELSE (SELECT count(*) FROM customer_master) END AS BIGINT) AS rows_written
FROM s LEFT JOIN d ON s.dataset = d.dataset
"""

CONFIG_SCENARIOS_DECODE_SQL = """
WITH s AS (SELECT key, value FROM engine_config WHERE category = 'scenarios'),
d AS (SELECT DISTINCT key AS dataset FROM engine_config WHERE category = 'datasets')
SELECT s.key AS scenario,
       json_extract_string(s.value, '$.dataset') AS dataset,
       json_extract_string(s.value, '$.output.mode') AS output_mode,
       json_extract_string(s.value, '$.output.format') AS output_format,
       CAST(json_extract(s.value, '$.output.columns') AS VARCHAR[]) AS output_columns,
       d.dataset IS NOT NULL AS dataset_known
FROM s LEFT JOIN d ON json_extract_string(s.value, '$.dataset') = d.dataset
"""

CONFIG_TABLE_SAVE_SQL = "SELECT category, key, value FROM engine_config"


def _labels_sql() -> str:
    from .labelling import _INACTIVE_CASE, _churn_case, _high_value_case
    return f"""
WITH d AS ({_customer_orders_sql()})
SELECT customer_id, 'high_value_customers' AS scenario, classification FROM ({_high_value_case('d')})
UNION ALL SELECT customer_id, 'inactive_customers', {_INACTIVE_CASE} FROM d
UNION ALL SELECT customer_id, 'churn_watch', {_churn_case()} FROM d
"""


RULE_LABEL_SUMMARY_SQL = f"""
SELECT scenario, classification, CAST(count(*) AS BIGINT) AS rows FROM ({_labels_sql()})
GROUP BY scenario, classification
"""


RULE_UNCLASSIFIED_SHARE_SQL = f"""
SELECT scenario, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE classification = 'Unclassified') AS BIGINT) AS unclassified,
       count(*) FILTER (WHERE classification = 'Unclassified') / count(*) AS unclassified_share
FROM ({_labels_sql()}) GROUP BY scenario
"""


def _hit_counts_sql() -> str:
    from .labelling import _HV, _IS_VIP
    return f"""
WITH d AS ({_customer_orders_sql()}),
hv AS (
  SELECT *, CASE WHEN m02 THEN 'Growing Customer' WHEN m01 THEN 'High Value Customer'
                 WHEN m03 THEN 'High Value Customer' ELSE 'Unclassified' END AS l1
  FROM (SELECT COALESCE({_HV}, false) AS m01,
               COALESCE(total_order_value BETWEEN 3000 AND 8000 AND order_count >= 20, false) AS m02,
               COALESCE({_IS_VIP} AND order_count > 0, false) AS m03,
               days_since_last_order
        FROM d)
), hv2 AS (
  SELECT *, COALESCE(l1 = 'High Value Customer' AND days_since_last_order > 365, false) AS m04 FROM hv
), hvw AS (
  SELECT *, CASE WHEN m04 THEN 'HVC-04' WHEN m02 THEN 'HVC-02' WHEN m01 THEN 'HVC-01'
                 WHEN m03 THEN 'HVC-03' END AS w FROM hv2
), ina AS (
  SELECT COALESCE(days_since_last_order > 365 AND order_count < 10, false) AS m01,
         COALESCE(order_count = 0, false) AS m02 FROM d
), inaw AS (SELECT *, CASE WHEN m01 THEN 'INA-01' WHEN m02 THEN 'INA-02' END AS w FROM ina),
chw AS (
  SELECT COALESCE(lower(trim(status)) = 'closed', false) AS m01,
         COALESCE(total_order_value < 0.5 * avg(total_order_value) OVER (PARTITION BY segment), false) AS m02,
         COALESCE(NOT regexp_matches(email, '^[^@ ]+@[^@ ]+$') OR email IS NULL, false) AS m03,
         COALESCE(order_count >= 1, false) AS m04,
         COALESCE((CASE WHEN order_count = 0 THEN NULL ELSE total_order_value / order_count END) > 400,
                  false) AS m05
  FROM d
), chww AS (SELECT *, CASE WHEN m01 THEN 'CHW-01' WHEN m04 THEN 'CHW-04' WHEN m05 THEN 'CHW-05'
                           WHEN m03 THEN 'CHW-03' WHEN m02 THEN 'CHW-02' END AS w FROM chw)
"""


def _hits(scenario: str, src: str, ids: list[str]) -> str:
    parts = []
    for rid in ids:
        m = "m" + rid.split("-")[1]
        parts.append(f"SELECT '{scenario}' AS scenario, '{rid}' AS rule_id, "
                     f"CAST(count(*) FILTER (WHERE {m}) AS BIGINT) AS matched, "
                     f"CAST(count(*) FILTER (WHERE w = '{rid}') AS BIGINT) AS won FROM {src}")
    return "\nUNION ALL ".join(parts)


RULE_HIT_COUNTS_SQL = (_hit_counts_sql()
                       + _hits("high_value_customers", "hvw", ["HVC-01", "HVC-02", "HVC-03", "HVC-04"])
                       + "\nUNION ALL " + _hits("inactive_customers", "inaw", ["INA-01", "INA-02"])
                       + "\nUNION ALL " + _hits("churn_watch", "chww",
                                                ["CHW-01", "CHW-02", "CHW-03", "CHW-04", "CHW-05"]))


def _pairs(scenario: str, src: str, ids: list[str]) -> str:
    parts = []
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            ma, mb = "m" + a.split("-")[1], "m" + b.split("-")[1]
            parts.append(f"SELECT '{scenario}' AS scenario, '{a}' AS rule_a, '{b}' AS rule_b, "
                         f"CAST(count(*) FILTER (WHERE {ma} AND {mb}) AS BIGINT) AS both_true FROM {src}")
    return "\nUNION ALL ".join(parts)


RULE_OVERLAP_REPORT_SQL = ("SELECT * FROM (" + _hit_counts_sql()
                           + _pairs("high_value_customers", "hvw", ["HVC-01", "HVC-02", "HVC-03"])
                           + "\nUNION ALL " + _pairs("inactive_customers", "inaw", ["INA-01", "INA-02"])
                           + "\nUNION ALL " + _pairs("churn_watch", "chww",
                                                     ["CHW-01", "CHW-02", "CHW-03", "CHW-04", "CHW-05"])
                           + ") WHERE both_true > 0")

def _labels_sql_at(as_of: str) -> str:
    from .labelling import _INACTIVE_CASE, _churn_case, _high_value_case
    return f"""
WITH d AS ({_customer_orders_sql(as_of)})
SELECT customer_id, 'high_value_customers' AS scenario, classification FROM ({_high_value_case('d')})
UNION ALL SELECT customer_id, 'inactive_customers', {_INACTIVE_CASE} FROM d
UNION ALL SELECT customer_id, 'churn_watch', {_churn_case()} FROM d
"""


SCENARIO_LABEL_DRIFT_SQL = f"""
WITH b AS (SELECT scenario, classification, count(*) AS n FROM ({_labels_sql_at('2024-11-04')}) GROUP BY 1, 2),
a AS (SELECT scenario, classification, count(*) AS n FROM ({_labels_sql_at('2024-11-11')}) GROUP BY 1, 2)
SELECT COALESCE(a.scenario, b.scenario) AS scenario, COALESCE(a.classification, b.classification) AS classification,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS rows_before, CAST(COALESCE(a.n, 0) AS BIGINT) AS rows_after,
       CAST(COALESCE(a.n, 0) - COALESCE(b.n, 0) AS BIGINT) AS change
FROM a FULL JOIN b ON a.scenario = b.scenario AND a.classification = b.classification
"""

LABEL_CHANGE_BETWEEN_RUNS_SQL = f"""
WITH a AS (SELECT customer_id, classification FROM ({_high_value_sql('2024-11-04')})),
b AS (SELECT customer_id, classification FROM ({_high_value_sql('2024-11-11')}))
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.classification AS label_before,
       b.classification AS label_after
FROM a FULL JOIN b ON a.customer_id = b.customer_id
WHERE a.classification IS DISTINCT FROM b.classification
"""
