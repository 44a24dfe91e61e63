"""Snapshot and customer ETL jobs: spec-driven snapshot joins, backfills,
age-group transforms, and the declarative join-and-select."""

from __future__ import annotations

from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bands
from ..operators.filters import equality_predicate
from ..operators.joins import join_chain
from ..operators.select import select_alias, select_positional
from ..session import fresh_path
from ..sources.config_table import config_from_table
from ..sources.readers import scan_file, scan_parquet, scan_table
from ..sources.writers import write_frame
from ..specs import EtlJobSpec
from ..tables import load, name_tables, table_path

RUN_DATE = "2024-11-11"
PARTITION_COLUMN = "ds_partition_dt"


def etl_spec(spark: SparkSession, data_dir: str, name: str = "daily_snapshot") -> EtlJobSpec:
    """A snapshot job spec stored in the config table (category ``etl_jobs``)."""
    config = config_from_table(load(spark, data_dir, "engine_config"))
    jobs = config.get("etl_jobs", {})
    if name not in jobs:
        raise ValueError(f"unknown ETL job {name!r}; known: {sorted(jobs)}")
    return EtlJobSpec.from_dict(jobs[name])


def _with_run_date(filters: Mapping[str, Any], run_date: str | None, column: str) -> dict[str, Any]:
    out = dict(filters)
    if run_date is not None and column in out:
        out[column] = run_date
    return out


def run_snapshot_job(spark: SparkSession, spec: EtlJobSpec, frames: Sequence[DataFrame],
                     run_date: str | None = None, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Filter each input to its conditions (the run date replaces the partition
    column's value), join them as specified, then select and rename.

    Filters apply to each table before the join, so for outer joins they
    restrict the inputs, not the joined rows, and they reach the Parquet scan.
    """
    if len(frames) != len(spec.tables):
        raise ValueError(f"spec names {len(spec.tables)} tables, got {len(frames)} frames")
    filtered = []
    for df, cond in zip(frames, spec.filters):
        pred = equality_predicate(df, _with_run_date(cond, run_date, partition_column))
        filtered.append(df if pred is None else df.where(pred))
    joined = join_chain(filtered, spec.aliases, spec.join_conditions, list(spec.join_types))
    return select_positional(joined, spec.selected_columns, spec.columns_alias)


def daily_snapshot_etl(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE,
                       output_path: str | None = None) -> DataFrame:
    """The configured daily snapshot job for one run date, written as Parquet and
    read back: live status rows of the day left-joined to that day's names."""
    spec = etl_spec(spark, data_dir)
    frames = spec_frames(spark, data_dir, spec)
    out = run_snapshot_job(spark, spec, frames, run_date)
    path = output_path or fresh_path(spark, "daily_snapshot")
    write_frame(out, path, "parquet", "overwrite")
    return spark.read.parquet(path)


def snapshot_backfill(spark: SparkSession, spec: EtlJobSpec, frames: Sequence[DataFrame], first: str,
                      last: str, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """The snapshot job for every run date in ``[first, last]`` as one plan.

    Running the per-date job N times would scan the inputs N times. Instead,
    each input keeps the rows of any date in the range (the date filter still
    reaches the scan), the date joins the key in every join step so rows only
    meet rows of their own day, and the result is tagged ``run_date``. Output
    rows equal the union of the N per-date runs, bag semantics included.
    """
    if first > last:
        raise ValueError(f"first run date {first} is after last {last}")
    aliases = list(spec.aliases)
    filtered = []
    for df, cond, alias in zip(frames, spec.filters, aliases):
        rest = {k: v for k, v in cond.items() if k != partition_column}
        pred = equality_predicate(df, rest)
        if partition_column in cond:
            in_range = F.col(partition_column).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
            pred = in_range if pred is None else pred & in_range
        filtered.append(df if pred is None else df.where(pred))
    steps = []
    for k, step in enumerate(spec.join_conditions):
        extra = ((f"{aliases[0]}.{partition_column}", "==", f"{aliases[k + 1]}.{partition_column}"),)
        steps.append(tuple(step) + extra)
    joined = join_chain(filtered, aliases, steps, list(spec.join_types))
    cols = [F.col(f"{aliases[0]}.{partition_column}").alias("run_date")]
    names = spec.columns_alias or [c.split(".")[-1] for c in spec.selected_columns]
    cols += [F.col(c).alias(a) for c, a in zip(spec.selected_columns, names)]
    return joined.select(*cols)


def snapshot_etl_backfill(spark: SparkSession, data_dir: str, first: str = "2024-11-01", last: str = "2024-11-14",
                          output_path: str | None = None) -> DataFrame:
    """The daily snapshot job for every run date in a range, written with one
    partition per date (rerunning a date replaces only that partition)."""
    spec = etl_spec(spark, data_dir)
    frames = spec_frames(spark, data_dir, spec)
    out = snapshot_backfill(spark, spec, frames, first, last)
    path = output_path or fresh_path(spark, "snapshot_backfill")
    write_frame(out, path, "parquet", "overwrite", partition_by=["run_date"])
    names = [c for c in out.columns if c != "run_date"]
    return spark.read.parquet(path).select("run_date", *names)


#: the daily customer extract: live snapshot rows with name, e-mail and label
CUSTOMER_EXTRACT = {
    "tables": ["status_snapshots", "name_snapshots", "customer_master", "account_features"],
    "ftype": ["table", "table", "table", "table"],
    "table_alias": ["a", "b", "c", "f"],
    "filter_conditions": [{PARTITION_COLUMN: RUN_DATE, "ds_record_status": 1}, {PARTITION_COLUMN: RUN_DATE}],
    "join_conditions": ["a.id = b.id", "a.id = c.customer_id", "c.customer_id = f.customer_id AND c.segment = f.customer_segment"],
    "join_type": ["left", "left", "left", "left"],
    "columns_alias": {"a.id": "id", "b.name": "b", "c.email": "email", "f.high_casa_customer": "high_casa"},
}


def spec_frames(spark: SparkSession, data_dir: str, spec: EtlJobSpec) -> list[DataFrame]:
    """The inputs of a job: catalog tables by name, files from the data folder."""
    return [scan_table(spark, t) if kind == "table" else load(spark, data_dir, t) for t, kind in zip(spec.tables, spec.kinds)]


def customer_extract_etl(spark: SparkSession, data_dir: str, job: Mapping[str, Any] = CUSTOMER_EXTRACT, run_date: str = RUN_DATE,
                         output_path: str | None = None) -> DataFrame:
    """The daily customer extract from four catalog tables, written as Parquet and read back.

    The tables of the data folder are named in the session's catalog first.
    """
    spec = EtlJobSpec.from_dict(job)
    name_tables(spark, data_dir, *spec.tables)
    path = output_path or fresh_path(spark, "customer_extract")
    write_frame(run_snapshot_job(spark, spec, spec_frames(spark, data_dir, spec), run_date), path, "parquet", "overwrite")
    return spark.read.parquet(path)


AGE_CUTS = (18, 65)
AGE_GROUPS = ("Minor", "Adult", "Senior")


def age_group_transform(df: DataFrame, cuts: Sequence[int] = AGE_CUTS,
                        names: Sequence[str] = AGE_GROUPS) -> DataFrame:
    """Replace ``age`` with ``age_group``; output columns customer_id, name,
    email, age_group, total_purchases in that order (impossible ages are not
    corrected; NULL age gives NULL)."""
    name_col = "customer_name" if "customer_name" in df.columns else "name"
    return df.select("customer_id", F.col(name_col).alias("name"), "email",
                     bands("age", cuts, names).alias("age_group"), "total_purchases")


def run_file_job(spark: SparkSession, input_path: str, output_path: str,
                 transform: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> DataFrame:
    """Read an input, apply a frame-to-frame function, write the output, and
    return the written output read back."""
    out = scan_parquet(spark, input_path).transform(transform)
    write_frame(out, output_path, fmt, "overwrite")
    return spark.read.format(fmt).load(output_path)


class FileJob:
    """A read-transform-write job between two locations.

    Subclasses override :meth:`transform`; :meth:`run` reads the input
    (Parquet, or CSV by suffix), applies it, writes the output in ``fmt`` and
    returns the written data read back.
    """

    def __init__(self, spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet"):
        self.spark = spark
        self.input_path = input_path
        self.output_path = output_path
        self.fmt = fmt

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def run(self) -> DataFrame:
        out = scan_file(self.spark, self.input_path).transform(self.transform)
        write_frame(out, self.output_path, self.fmt, "overwrite")
        return self.spark.read.format(self.fmt).load(self.output_path)


class CustomerAgeGroupJob(FileJob):
    """Customers with age replaced by an age group (see :func:`age_group_transform`)."""

    def __init__(self, spark: SparkSession, input_path: str, output_path: str,
                 cuts: Sequence[int] = AGE_CUTS, names: Sequence[str] = AGE_GROUPS):
        super().__init__(spark, input_path, output_path)
        self.cuts, self.names = cuts, names

    def transform(self, df: DataFrame) -> DataFrame:
        return age_group_transform(df, self.cuts, self.names)


def customer_age_group_etl(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Customers with age replaced by an age group, read from the input path and
    written to the output path."""
    path = output_path or fresh_path(spark, "customer_age_group")
    return CustomerAgeGroupJob(spark, table_path(data_dir, "customer_master"), path).run()


def declarative_join_select(spark: SparkSession, data_dir: str,
                            spec: Mapping[str, Any] | None = None) -> DataFrame:
    """One frame from a declarative spec: aliased tables, join triples, a join
    type, and selected columns with their aliases (in spec order)."""
    spec = spec or {
        "tables": ["customer_master", "account_features"],
        "table_aliases": ["c", "f"],
        "join_conditions": [[["c.customer_id", "==", "f.customer_id"]]],
        "join_type": "inner",
        "selected_columns": {"c.customer_id": "customer_id", "c.customer_name": "customer_name",
                             "f.customer_segment": "segment", "f.high_casa_customer": "label"},
    }
    return join_select(spark, data_dir, spec)


def join_select(spark: SparkSession, data_dir: str, spec: Mapping[str, Any]) -> DataFrame:
    """Build a frame from ``{tables, table_aliases, join_conditions, join_type,
    selected_columns (mapping or list), columns_alias}``; all six keys needed."""
    for key in ("tables", "table_aliases", "join_conditions", "join_type", "selected_columns"):
        if key not in spec:
            raise ValueError(f"join spec is missing {key!r}")
    frames = [load(spark, data_dir, t) for t in spec["tables"]]
    conditions = [[c] if isinstance(c, str) else c for c in spec["join_conditions"]]
    joined = join_chain(frames, spec["table_aliases"], conditions, spec["join_type"])
    sel = spec.get("columns_alias")
    if not isinstance(sel, Mapping):
        sel = spec["selected_columns"]
    if isinstance(sel, Mapping):
        return select_alias(joined, list(sel.items()))
    return select_positional(joined, sel, spec.get("columns_alias"))


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot (id, day) pairs carrying two or more distinct statuses (NULL
    counts), with the statuses sorted ascending, NULL first."""
    from ..operators.quality import value_conflicts
    return value_conflicts(load(spark, data_dir, "status_snapshots"), ["id", "ds_partition_dt"],
                           "ds_record_status")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

DAILY_SNAPSHOT_ETL_SQL = """
SELECT a.id, b.name AS b
FROM (SELECT * FROM status_snapshots WHERE ds_partition_dt = DATE '2024-11-11' AND ds_record_status = 1) a
LEFT JOIN (SELECT * FROM name_snapshots WHERE ds_partition_dt = DATE '2024-11-11') b ON a.id = b.id
"""
SNAPSHOT_ETL_BACKFILL_SQL = """
SELECT a.ds_partition_dt AS run_date, a.id, b.name AS b
FROM (SELECT * FROM status_snapshots
      WHERE ds_partition_dt BETWEEN DATE '2024-11-01' AND DATE '2024-11-14' AND ds_record_status = 1) a
LEFT JOIN (SELECT * FROM name_snapshots WHERE ds_partition_dt BETWEEN DATE '2024-11-01' AND DATE '2024-11-14') b
  ON a.id = b.id AND a.ds_partition_dt = b.ds_partition_dt
"""
CUSTOMER_EXTRACT_ETL_SQL = """
SELECT a.id, b.name AS b, c.email, f.high_casa_customer AS high_casa
FROM (SELECT * FROM status_snapshots WHERE ds_partition_dt = DATE '2024-11-11' AND ds_record_status = 1) a
LEFT JOIN (SELECT * FROM name_snapshots WHERE ds_partition_dt = DATE '2024-11-11') b ON a.id = b.id
LEFT JOIN customer_master c ON a.id = c.customer_id
LEFT JOIN account_features f ON c.customer_id = f.customer_id AND c.segment = f.customer_segment
"""
CUSTOMER_AGE_GROUP_ETL_SQL = """
SELECT customer_id, customer_name AS name, email,
       CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Minor' WHEN age < 65 THEN 'Adult' ELSE 'Senior' END
         AS age_group,
       total_purchases
FROM customer_master
"""
DECLARATIVE_JOIN_SELECT_SQL = """
SELECT c.customer_id, c.customer_name, f.customer_segment AS segment, f.high_casa_customer AS label
FROM customer_master c JOIN account_features f ON c.customer_id = f.customer_id
"""
SNAPSHOT_CONFLICTS_SQL = """
SELECT id, ds_partition_dt,
       CASE WHEN bool_or(ds_record_status IS NULL)
            THEN list_prepend(CAST(NULL AS INTEGER),
                              list_sort(list(DISTINCT ds_record_status) FILTER (WHERE ds_record_status IS NOT NULL)))
            ELSE list_sort(list(DISTINCT ds_record_status) FILTER (WHERE ds_record_status IS NOT NULL))
       END AS statuses
FROM status_snapshots GROUP BY id, ds_partition_dt
HAVING count(DISTINCT ds_record_status) + max(CASE WHEN ds_record_status IS NULL THEN 1 ELSE 0 END) >= 2
"""
