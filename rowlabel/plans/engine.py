"""Scenario runs driven by the configuration and definition tables.

A scenario names a dataset (from the ``datasets`` config category), an output
(mode, format, kept columns) and, through the definition tables, its rules and
named conditions. Running it assembles the dataset, labels it, trims it to the
output columns and writes it once. Running several shares each dataset: a
dataset used by more than one scenario is written once to the shared folder
and every scenario reads it from there, which also cuts the lineage so a lost
executor does not recompute the rollup.

A multi-scenario run records each finished scenario in a small run log next
to the outputs; resuming the same run skips the scenarios already logged and
reruns the rest, so after a stop every output equals an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import Counter
from dataclasses import dataclass, field
from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ..operators.rules import Labelled, apply_rules, match_column
from ..operators.select import select_output_columns
from ..session import fresh_path, materialize
from ..sources.config_table import config_from_table
from ..sources.readers import read_if_there
from ..sources.writers import count_output, write_frame
from ..specs import DEFAULT_LABEL, DatasetSpec, NamedCondition, Rule, ScenarioSpec
from ..tables import load
from .datasets import load_dataset

log = logging.getLogger("rowlabel.engine")

#: names the folder of each run in an output that is appended to
RUN_COLUMN = "run_id"

RUN_SCHEMA = StructType([StructField("scenario", StringType(), False),
                         StructField("succeeded", BooleanType(), False),
                         StructField("rows_written", LongType(), True)])


@dataclass
class Engine:
    """A configuration, and the rule and condition definition tables if there are any.

    Scenarios are a mapping by name, or a list of mappings that hold their ``name``. Rules and
    conditions come from the scenario itself, in its order, then from the definition tables.
    """

    config: dict[str, dict[str, Any]]
    rule_defs: DataFrame | None = None
    condition_defs: DataFrame | None = None
    _rule_rows: list | None = field(default=None, repr=False)
    _condition_rows: list | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        scenarios = self.config.get("scenarios") or {}
        if not isinstance(scenarios, Mapping):
            names = [s.get("name") for s in scenarios]
            if None in names or len(set(names)) < len(names):
                raise ValueError(f"scenarios need names of their own: {names}")
            self.config = {**self.config, "scenarios": dict(zip(names, scenarios))}

    def rule_rows(self) -> list:
        """All rule definition rows, read once (a small definition table)."""
        if self._rule_rows is None:
            self._rule_rows = [r.asDict() for r in self.rule_defs.collect()] if self.rule_defs is not None else []
        return self._rule_rows

    def condition_rows(self) -> list:
        """All named-condition rows, read once (a small definition table)."""
        if self._condition_rows is None:
            self._condition_rows = [r.asDict() for r in self.condition_defs.collect()] if self.condition_defs is not None else []
        return self._condition_rows

    @property
    def run_date(self) -> str:
        return str(self.config.get("global", {}).get("run_date") or dt.date.today().isoformat())

    @property
    def default_label(self) -> str:
        return str(self.config.get("global", {}).get("default_label") or DEFAULT_LABEL)

    def scenario_names(self) -> list[str]:
        return list(self.config.get("scenarios", {}))

    def dataset_spec(self, name: str) -> DatasetSpec:
        datasets = self.config.get("datasets", {})
        if name not in datasets:
            raise ValueError(f"unknown dataset {name!r}; known: {sorted(datasets)}")
        return DatasetSpec.from_dict(name, datasets[name])

    def scenario(self, name: str) -> ScenarioSpec:
        scenarios = self.config.get("scenarios", {})
        if name not in scenarios:
            raise ValueError(f"unknown scenario {name!r}; known: {sorted(scenarios)}")
        base = ScenarioSpec.from_dict(name, scenarios[name])
        rules = sorted((r for r in self.rule_rows() if r["scenario"] == name), key=lambda r: r["rule_id"])
        conds = [c for c in self.condition_rows() if c["scenario"] == name]
        every = (*base.rules, *(Rule.from_dict(r, i) for i, r in enumerate(rules)))
        twice = sorted(i for i, n in Counter(r.rule_id for r in every).items() if n > 1)
        if twice:
            raise ValueError(f"scenario {name!r} has more than one rule with the id {', '.join(twice)}")
        return ScenarioSpec(name, base.dataset, base.output, every,
                            (*base.conditions, *(NamedCondition.from_dict(c) for c in conds)))


def load_engine(spark: SparkSession, data_dir: str) -> Engine:
    """Read ``engine_config``, ``rule_defs`` and ``condition_defs`` from a data folder."""
    return Engine(config_from_table(load(spark, data_dir, "engine_config")),
                  load(spark, data_dir, "rule_defs"), load(spark, data_dir, "condition_defs"))


def label_scenario(dataset: DataFrame, scenario: ScenarioSpec, default: str = DEFAULT_LABEL,
                   trace: bool = False) -> Labelled:
    """Label a dataset with a scenario's rules: descending priority, ties in the order of the
    scenario (stored rules ascend by id), invalid rules skipped and reported."""
    out = apply_rules(dataset, scenario.rules, scenario.conditions, default=default, trace=trace)
    for rule_id, reason in out.skipped:
        log.warning("scenario %s skipped rule %s: %s", scenario.name, rule_id, reason)
    return out


@dataclass
class ScenarioRun:
    """What one scenario run did."""

    scenario: str
    succeeded: bool
    rows_written: int | None = None
    path: str | None = None
    skipped_rules: list[tuple[str, str]] = field(default_factory=list)
    error: str | None = None
    resumed: bool = False


def run_scenario(spark: SparkSession, engine: Engine, name: str, data_dir: str, output_root: str,
                 dataset: DataFrame | None = None, as_of: str | None = None, run_id: str | None = None) -> ScenarioRun:
    """Resolve, load, label, trim and write one scenario (raises on failure).

    In append mode every run has a folder of its own in the output. Repeating a run, say after a
    stop, replaces what it had written and leaves all others alone.
    """
    sc = engine.scenario(name)
    spec = engine.dataset_spec(sc.dataset)
    frame = dataset if dataset is not None else load_dataset(spark, data_dir, spec, as_of or engine.run_date)
    labelled = label_scenario(frame, sc, engine.default_label)
    out = select_output_columns(labelled.frame, sc.output.columns)
    if len(set(out.columns)) != len(out.columns):
        raise ValueError(f"scenario {name!r} output has duplicate column names: {out.columns}")
    path = sc.output.path or f"{output_root.rstrip('/')}/{name}"
    target, mode = path, sc.output.mode
    if mode == "append":
        target, mode = f"{path}/{RUN_COLUMN}={run_id or uuid.uuid4().hex}", "overwrite"
    write_frame(out, target, sc.output.format, mode)
    rows = count_output(spark, target, sc.output.format)
    return ScenarioRun(name, True, rows, path, labelled.skipped)


def write_rule_outputs(spark: SparkSession, engine: Engine, name: str, data_dir: str, output_root: str,
                       dataset: DataFrame | None = None) -> dict[str, str]:
    """Write, per rule of a scenario that lists output columns, its matching
    rows (as the rule saw the label) with ``rule_id`` and those columns.

    One pass over the dataset finds every rule's rows and writes them by rule; each output is
    then made from its own rows alone. Returns ``{rule_id: path}``.
    """
    sc = engine.scenario(name)
    frame = dataset if dataset is not None else load_dataset(spark, data_dir, engine.dataset_spec(sc.dataset), engine.run_date)
    traced = apply_rules(frame, sc.rules, sc.conditions, default=engine.default_label, trace=True, keep_conditions=True)
    for rule_id, reason in traced.skipped:
        log.warning("scenario %s skipped rule %s: %s", name, rule_id, reason)
    wanted = [(i, r) for i, r in enumerate(traced.applied) if r.output_columns]
    if not wanted:
        return {}
    matched = F.array_compact(F.array(*[F.when(F.col(match_column(i)), F.lit(r.rule_id)) for i, r in wanted]))
    columns = list(dict.fromkeys(c for _, r in wanted for c in r.output_columns))
    rows = materialize(traced.frame.select(F.explode(matched).alias("_rule"), *columns), spark, f"matches-{name}", "_rule")
    paths = {}
    for _, rule in wanted:
        paths[rule.rule_id] = f"{output_root.rstrip('/')}/{name}/rule_outputs/{rule.rule_id}"
        out = rows.where(F.col("_rule") == rule.rule_id).select(F.lit(rule.rule_id).alias("rule_id"), *rule.output_columns)
        write_frame(out, paths[rule.rule_id], "parquet", "overwrite")
    return paths


def read_output(spark: SparkSession, run: ScenarioRun, fmt: str, columns: Sequence[str] | None) -> DataFrame:
    """Read a scenario's written output back with its columns in config order."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.load(run.path)
    return df.select(*columns) if columns else df.drop(RUN_COLUMN)


def _run_log_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/_run_log"


def finished_scenarios(spark: SparkSession, output_root: str, run_id: str) -> dict[str, int | None]:
    """Scenarios the run log records as finished for ``run_id``."""
    stored = read_if_there(spark.read.format("parquet"), _run_log_path(output_root))
    if stored is None:
        return {}
    rows = stored.where(F.col("run_id") == run_id).select("scenario", "rows_written").collect()
    return {r["scenario"]: r["rows_written"] for r in rows}


def _log_finished(spark: SparkSession, output_root: str, run_id: str, run: ScenarioRun) -> None:
    # one row per finished scenario: what it wrote and which rules it skipped
    skipped = [rule_id for rule_id, _ in run.skipped_rules]
    spark.createDataFrame([(run_id, run.scenario, run.rows_written, skipped)],
                          "run_id string, scenario string, rows_written bigint, skipped_rules array<string>") \
        .coalesce(1).write.mode("append").parquet(_run_log_path(output_root))


def run_log(spark: SparkSession, output_root: str) -> DataFrame:
    """The run log of an output folder: run id, scenario, rows written and the
    ids of the rules the scenario skipped."""
    return spark.read.parquet(_run_log_path(output_root))


def run_all_scenarios(spark: SparkSession, engine: Engine, data_dir: str, output_root: str,
                      names: Sequence[str] | None = None, run_id: str | None = None,
                      stop_after: int | None = None) -> list[ScenarioRun]:
    """Run scenarios (default: all configured), one output each.

    A scenario whose dataset is unknown, or that fails at planning or writing,
    fails alone and is logged; the others still run. Datasets shared by
    several scenarios are computed once. With ``run_id`` the run is resumable:
    scenarios already finished under that id are skipped. ``stop_after``
    stops after that many scenarios have run (to exercise a restart).
    """
    names = list(names) if names is not None else engine.scenario_names()
    run_id = run_id or uuid.uuid4().hex
    done = finished_scenarios(spark, output_root, run_id)
    users: dict[str, list[str]] = {}
    for n in names:
        try:
            users.setdefault(engine.scenario(n).dataset, []).append(n)
        except ValueError:
            pass
    shared: dict[str, DataFrame] = {}
    runs: list[ScenarioRun] = []
    executed = 0
    for n in names:
        if n in done:
            sc_path = engine.scenario(n).output.path or f"{output_root.rstrip('/')}/{n}"
            runs.append(ScenarioRun(n, True, done[n], sc_path, resumed=True))
            continue
        if stop_after is not None and executed >= stop_after:
            break
        executed += 1
        try:
            sc = engine.scenario(n)
            spec = engine.dataset_spec(sc.dataset)
            pending = [u for u in users.get(sc.dataset, []) if u not in done]
            if sc.dataset not in shared and len(pending) > 1:
                shared[sc.dataset] = materialize(load_dataset(spark, data_dir, spec, engine.run_date),
                                                 spark, f"dataset-{sc.dataset}")
            run = run_scenario(spark, engine, n, data_dir, output_root, shared.get(sc.dataset), run_id=run_id)
            _log_finished(spark, output_root, run_id, run)
        except Exception as exc:
            log.error("scenario %s failed: %s", n, exc)
            run = ScenarioRun(n, False, None, error=str(exc) or type(exc).__name__)
        runs.append(run)
    return runs


def runs_frame(spark: SparkSession, runs: Sequence[ScenarioRun]) -> DataFrame:
    """The run report: scenario, succeeded, rows_written (NULL when failed)."""
    return spark.createDataFrame([(r.scenario, r.succeeded, r.rows_written) for r in runs], RUN_SCHEMA)


def scenario_output_root(spark: SparkSession, label: str = "scenarios") -> str:
    """A fresh folder for one run's scenario outputs under the shared folder."""
    return fresh_path(spark, label)
