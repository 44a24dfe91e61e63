"""Datasets: the frames that scenarios label, assembled from a dataset spec.

A spec names its tables and join steps. Two shapes are supported:

* ``base_table`` is one of ``tables``: start from it and apply each join step
  (its own table, SQL conditions and type). Columns of later tables whose
  names already exist are dropped, so every dataset column has one name.
* ``base_table`` names a rollup (``customer_rollup``): the first table is the
  entity table and each join step's table is a child feed rolled up to the
  entity grain *before* the join, so entities are labelled once each. The
  step's conditions and type apply to that one-to-one join; a one-sided
  condition (only active customers) zeroes the measures but keeps the row.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_on_sql
from ..operators.rollup import ORDER_MEASURES, attach_rollup, order_rollup, order_rollup_by_date
from ..sources.readers import bind_sources
from ..specs import DatasetSpec
from ..tables import table_path

RollupBuilder = Callable[[DataFrame, str | dt.date], DataFrame]

#: rollup bases: name -> builder of per-entity measures from the child feed
ROLLUPS: dict[str, RollupBuilder] = {"customer_rollup": order_rollup}


def dataset_sources(spark: SparkSession, data_dir: str, spec: DatasetSpec,
                    register_views: bool = False) -> dict[str, DataFrame]:
    """Bind every table of a spec to its catalog table, its own path or its Parquet file in ``data_dir``."""
    items = [(t, "table", spec.catalog[t]) if t in spec.catalog else (t, "file", spec.paths.get(t) or table_path(data_dir, t))
             for t in spec.tables]
    return bind_sources(spark, items, register_views)


def build_dataset(spec: DatasetSpec, sources: Mapping[str, DataFrame],
                  as_of: str | dt.date = "2024-11-11") -> DataFrame:
    """Assemble one dataset lazily; nothing is read until an action."""
    if spec.base_table in ROLLUPS:
        if not spec.tables or not spec.joins:
            raise ValueError(f"rollup dataset {spec.name!r} needs an entity table and a child join")
        entity_name = spec.tables[0]
        frame = sources[entity_name]
        for step in spec.joins:
            measures = ROLLUPS[spec.base_table](sources[step.table], as_of)
            frame = attach_rollup(frame, measures, as_of, step.conditions, step.how,
                                  entity_alias=entity_name, child_alias=step.table)
        return frame
    if spec.base_table not in sources:
        raise ValueError(f"dataset {spec.name!r}: unknown base table {spec.base_table!r}")
    frame = sources[spec.base_table].alias(spec.base_table)
    cols = [F.col(f"{spec.base_table}.{c}") for c in sources[spec.base_table].columns]
    seen = set(sources[spec.base_table].columns)
    for step in spec.joins:
        right = sources[step.table]
        frame = join_on_sql(frame, right.alias(step.table), step.conditions, step.how)
        for c in right.columns:
            if c not in seen:
                cols.append(F.col(f"{step.table}.{c}"))
                seen.add(c)
    return frame.select(*cols)


def build_nested_dataset(spec: DatasetSpec, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Assemble a dataset with one struct column for each table, named like the table.

    Join conditions and rules name columns as ``table.column``, so tables may share column names
    and a rule can ask whether a table had a match (``table.key IS NULL``). Every join step
    applies with its own table, conditions and type.
    """
    def table(name: str) -> DataFrame:
        if name not in sources:
            raise ValueError(f"dataset {spec.name!r}: unknown table {name!r}")
        return sources[name].select(F.struct(*[F.col(c) for c in sources[name].columns]).alias(name))

    frame = table(spec.base_table)
    for step in spec.joins:
        frame = join_on_sql(frame, table(step.table), step.conditions, step.how)
    return frame


def build_dataset_by_date(spec: DatasetSpec, sources: Mapping[str, DataFrame],
                          dates: Sequence[str]) -> tuple[DataFrame, list[dict[str, str]]]:
    """A rollup dataset for several as-of dates as one frame.

    Returns the frame (entity columns plus measures suffixed ``__<k>``) and,
    per date, the mapping from measure name to its suffixed column, so a
    caller can label the same rows once per date without a second scan or a
    join between dates. Only rollup datasets are supported.
    """
    if spec.base_table not in ROLLUPS or spec.base_table != "customer_rollup":
        raise ValueError(f"dataset {spec.name!r} is not a customer rollup")
    entity_name, step = spec.tables[0], spec.joins[0]
    measures = order_rollup_by_date(sources[step.table], dates)
    frame = attach_rollup(sources[entity_name], measures, list(dates), step.conditions, step.how,
                          entity_alias=entity_name, child_alias=step.table)
    views = [{m: f"{m}__{k}" for m in ORDER_MEASURES} for k in range(len(dates))]
    return frame, views


def load_dataset(spark: SparkSession, data_dir: str, spec: DatasetSpec,
                 as_of: str | dt.date = "2024-11-11") -> DataFrame:
    """Bind a spec's tables from ``data_dir`` and assemble the dataset."""
    return build_dataset(spec, dataset_sources(spark, data_dir, spec), as_of)
