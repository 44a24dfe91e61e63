"""Upsert an arriving feed into a current-rows table kept as partitioned Parquet.

Without a transactional table format, an upsert rewrites files. To keep each
merge proportional to what arrives (not to the whole table), the target is
partitioned by a stable date: the date of the first version of each key that
reached the table. A merge

1. reduces the incoming rows to one latest version per key;
2. looks up which incoming keys the target already holds, and in which
   partition (a two-column scan; the semi join can use a runtime Bloom filter);
3. reads only the affected partitions, keeps the latest version per key of
   stored plus incoming rows, stages the result in the shared folder (it is
   written over the partitions it reads), and replaces just those partitions;
4. records the merged arrival days in a small log next to the table.

Merging is "keep the greatest version", which is associative and idempotent,
so days can be merged in batches, a repeated day changes nothing, and a run
stopped after step 3 but before step 4 is simply merged again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.readers import read_if_there
from ..sources.writers import write_frame
from .versions import latest_versions

PART = "first_seen_date"


@dataclass
class MergeReport:
    merged_days: list[str]
    skipped_days: list[str]
    batches: int


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}/_merged_days"


def merged_days(spark: SparkSession, target: str) -> set[str]:
    """Arrival days already merged into ``target``."""
    log = read_if_there(spark.read.format("parquet"), _log_path(target))
    return {r["day"].isoformat() for r in log.select("day").distinct().collect()} if log is not None else set()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The current-rows table without its partition column."""
    return spark.read.parquet(target).drop(PART)


def merge_batch(spark: SparkSession, incoming: DataFrame, target: str, key: str = "order_id",
                version: str = "ingested_at", date_of: str = "order_ts") -> None:
    """Merge one batch of rows into ``target`` (steps 1 to 3 above)."""
    inc = latest_versions(incoming, key, version).withColumn(PART, F.to_date(date_of))
    stored = read_if_there(spark.read.format("parquet"), target)
    if stored is not None:
        idx = stored.select(F.col(key).alias("__k"), F.col(PART).alias("__stored_part"))
        hits = idx.join(inc.select(F.col(key).alias("__k")).distinct(), "__k", "left_semi")
        inc = (inc.join(hits, inc[key] == hits["__k"], "left")
               .withColumn(PART, F.coalesce(F.col("__stored_part"), F.col(PART)))
               .drop("__k", "__stored_part"))
        inc = materialize(inc, spark, "merge-incoming")
        parts = [r[PART] for r in inc.select(PART).distinct().collect()]
        existing = stored.where(F.col(PART).isin(*parts)) if parts else stored.where(F.lit(False))
        merged = latest_versions(existing.unionByName(inc), key, version)
        # the result replaces partitions it was read from, so it is staged first
        merged = materialize(merged, spark, "merge-staged")
        write_frame(merged, target, "parquet", "overwrite", partition_by=[PART])
    else:
        write_frame(inc, target, "parquet", "overwrite", partition_by=[PART], replace_present_only=False)


def merge_days(spark: SparkSession, feed: DataFrame, target: str, last_day: str,
               day_column: str = "ds_partition_dt", days_per_batch: int | None = None,
               key: str = "order_id", version: str = "ingested_at") -> MergeReport:
    """Merge every arrival day up to ``last_day`` not yet merged, in day order.

    ``days_per_batch=None`` merges all pending days in one batch (the result
    is the same as merging them one by one). Days already in the log are
    skipped, so a rerun or a restart resumes after the last completed batch.
    """
    done = merged_days(spark, target)
    cutoff = F.lit(last_day).cast("date")
    all_days = sorted(r[0].isoformat() for r in feed.where(F.col(day_column) <= cutoff)
                      .select(day_column).distinct().collect())
    pending = [d for d in all_days if d not in done]
    size = days_per_batch or max(len(pending), 1)
    batches = [pending[i:i + size] for i in range(0, len(pending), size)]
    for days in batches:
        lo, hi = F.lit(days[0]).cast("date"), F.lit(days[-1]).cast("date")
        day_set = [F.lit(d).cast("date") for d in days]
        rows = feed.where(F.col(day_column).between(lo, hi) & F.col(day_column).isin(*day_set))
        merge_batch(spark, rows, target, key, version)
        _record(spark, target, days)
    return MergeReport(pending, sorted(done & set(all_days)), len(batches))


def _record(spark: SparkSession, target: str, days: Sequence[str]) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(dt.date.fromisoformat(d), stamp) for d in days], "day date, merged_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(_log_path(target))
