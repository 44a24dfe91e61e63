"""The configuration table: rows of ``(category, key, value)`` with JSON values.

Categories used by the engine: ``global`` (``run_date``, ``default_label``),
``datasets`` (name -> dataset spec), ``scenarios`` (name -> dataset and
output), ``etl_jobs`` (name -> snapshot job spec), ``performance``.
Configuration is metadata: it is small and is read into the Spark driver.
"""

from __future__ import annotations

import json
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..specs import NamedCondition, Rule
from .writers import save_table

CONFIG_SCHEMA = StructType([StructField("category", StringType(), False),
                            StructField("key", StringType(), False),
                            StructField("value", StringType(), True)])

SCENARIO_JSON = ("struct<dataset: string, output: struct<mode: string, format: string, "
                 "columns: array<string>>>")


def config_from_table(df: DataFrame) -> dict[str, dict[str, Any]]:
    """Decode a config table into ``{category: {key: value}}``."""
    out: dict[str, dict[str, Any]] = {}
    for row in df.select("category", "key", "value").collect():
        value = None if row["value"] is None else json.loads(row["value"])
        out.setdefault(row["category"], {})[row["key"]] = value
    return out


def config_rows(config: Mapping[str, Mapping[str, Any]]) -> list[tuple[str, str, str]]:
    """One row per (category, key); every value, list and scalar included, as JSON text."""
    rows = []
    for category, entries in config.items():
        if not isinstance(entries, Mapping):
            raise ValueError(f"category {category!r} must map keys to values")
        for key, value in entries.items():
            rows.append((str(category), str(key), json.dumps(value)))
    return rows


def save_config(spark: SparkSession, config: Mapping[str, Mapping[str, Any]], table: str,
                path: str | None = None) -> DataFrame:
    """Store a configuration as a catalog table, replacing the previous table.

    Saving twice gives the same table, not twice the rows. Returns the table.
    """
    df = spark.createDataFrame(config_rows(config), CONFIG_SCHEMA)
    save_table(df, table, "parquet", path, "overwrite")
    return spark.table(table)


def scenarios_frame(config_df: DataFrame) -> DataFrame:
    """One typed row per scenario definition, decoded in Spark.

    Columns: scenario, dataset, output_mode, output_format, output_columns
    (the JSON list in order, NULL if absent) and dataset_known (a ``datasets``
    row has that name). Text is kept exactly.
    """
    sc = config_df.where(F.col("category") == "scenarios").select(
        F.col("key").alias("scenario"), F.from_json("value", SCENARIO_JSON).alias("j"))
    datasets = (config_df.where(F.col("category") == "datasets")
                .select(F.col("key").alias("__dataset")).distinct())
    return (sc.join(datasets, F.col("j.dataset") == F.col("__dataset"), "left")
            .select("scenario",
                    F.col("j.dataset").alias("dataset"),
                    F.col("j.output.mode").alias("output_mode"),
                    F.col("j.output.format").alias("output_format"),
                    F.col("j.output.columns").alias("output_columns"),
                    F.col("__dataset").isNotNull().alias("dataset_known")))


def rules_from_table(rule_defs: DataFrame, scenario: str) -> list[Rule]:
    """The rule rows of one scenario (definition tables are small metadata)."""
    rows = rule_defs.where(F.col("scenario") == scenario).collect()
    return [Rule.from_dict(r.asDict(), i) for i, r in enumerate(sorted(rows, key=lambda r: r["rule_id"]))]


def conditions_from_table(condition_defs: DataFrame, scenario: str) -> list[NamedCondition]:
    """The named-condition rows of one scenario."""
    rows = condition_defs.where(F.col("scenario") == scenario).collect()
    return [NamedCondition.from_dict(r.asDict()) for r in rows]
