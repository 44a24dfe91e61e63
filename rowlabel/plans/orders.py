"""Order-feed jobs: ingest with quarantine, current versions, upserts, orphan
checks, band distribution and approximate statistics."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..operators.joins import band_lookup
from ..operators.merge import merge_days, read_target
from ..operators.quality import customer_checks, orphan_rows, quarantine_reason
from ..operators.versions import latest_versions
from ..session import fresh_path
from ..sources.readers import scan_parquet
from ..sources.writers import write_frame
from ..tables import load, table_path

RUN_DATE = "2024-11-11"

#: the delivered order feed's declared schema
ORDER_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_ts", TimestampNTZType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("order_status", StringType()),
    StructField("channel", StringType()),
    StructField("note", StringType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("ds_partition_dt", DateType()),
])

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]


def ingest_orders(spark: SparkSession, input_path: str, curated_path: str, quarantine_path: str) -> DataFrame:
    """Read delivered order files with the declared schema, write rows missing
    a customer id or an amount (with a reason) to quarantine, and the rest,
    unchanged, to a curated table partitioned by arrival date.

    The two outputs are two narrow scans of the input; nothing is shuffled.
    Returns the curated rows read back.
    """
    feed = scan_parquet(spark, input_path, ORDER_SCHEMA)
    reason = quarantine_reason([("missing_customer_id", F.col("customer_id").isNull()),
                                ("missing_amount", F.col("amount").isNull())])
    write_frame(feed.where(reason.isNotNull()).withColumn("reason", reason), quarantine_path)
    write_frame(feed.where(reason.isNull()), curated_path, partition_by=["ds_partition_dt"])
    return spark.read.parquet(curated_path).select(*ORDER_COLUMNS)


def order_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order feed of a data folder into fresh curated and quarantine tables."""
    root = fresh_path(spark, "order_ingest")
    return ingest_orders(spark, table_path(data_dir, "purchase_orders"), f"{root}/curated", f"{root}/quarantine")


def order_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order: its latest delivered version."""
    return latest_versions(load(spark, data_dir, "purchase_orders"))


def order_upsert_merge(spark: SparkSession, data_dir: str, last_day: str = RUN_DATE,
                       first_pass_until: str | None = "2024-06-30", target: str | None = None) -> DataFrame:
    """Merge arrival days into a current-orders table up to ``last_day``.

    By default the run merges in two passes, up to ``first_pass_until`` and
    then the remaining days, as a daily schedule resuming from its log would;
    the result equals one pass. Returns the target table.
    """
    feed = load(spark, data_dir, "purchase_orders")
    target = target or fresh_path(spark, "current_orders")
    if first_pass_until and first_pass_until < last_day:
        merge_days(spark, feed, target, first_pass_until)
    merge_days(spark, feed, target, last_day)
    return read_target(spark, target).select(*ORDER_COLUMNS)


def order_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders naming no customer or an unknown customer, with a reason."""
    current = latest_versions(load(spark, data_dir, "purchase_orders").select(
        "order_id", "customer_id", "ingested_at"))
    return orphan_rows(current, load(spark, data_dir, "customer_master")).select(
        "order_id", "customer_id", "reason")


def order_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per amount band: count and total amount (0 when empty).

    Orders are reduced to counts per band first; the result is then attached to
    every band row, so empty bands appear with zeros.
    """
    bands = load(spark, data_dir, "amount_bands")
    current = latest_versions(load(spark, data_dir, "purchase_orders").select("order_id", "amount", "ingested_at"))
    per_band = (band_lookup(current, bands, "amount").groupBy("band_id")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")))
    total_type = per_band.schema["total_amount"].dataType
    return (bands.select("band_id", "band_name").join(per_band, "band_id", "left")
            .select("band_id", "band_name",
                    F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                    F.coalesce("total_amount", F.lit(0).cast(total_type)).alias("total_amount")))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str,
                                  probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles per channel over current orders with an
    amount (NULL channel is its own group), one row per channel and p.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, so a channel holding most orders is no hot partition; rank error
    is about ``1 / accuracy``.
    """
    current = latest_versions(load(spark, data_dir, "purchase_orders").select(
        "order_id", "channel", "amount", "ingested_at")).where(F.col("amount").isNotNull())
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = current.groupBy("channel").agg(F.percentile_approx("amount", ps, accuracy).alias("__q"))
    return q.select("channel", F.inline(F.arrays_zip(ps.alias("p"), F.col("__q").alias("v")))).select(
        "channel", "p", F.col("v").cast("decimal(18,2)").alias("amount_quantile"))


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ordering customers per arrival day; days whose
    customers are all NULL give 0.

    Each task builds a mergeable HLL sketch per day (``hll_sketch_agg``,
    2^``lg_config_k`` buckets) and only sketches are shuffled, so a day with
    most of the orders is no hot partition. Small sets stay in the sketch's
    exact list mode; large ones have a relative standard error of about
    1.04 / sqrt(2^lg_config_k) (0.8% at the default).
    """
    sketches = load(spark, data_dir, "purchase_orders").groupBy("ds_partition_dt").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("__sketch"))
    return sketches.select("ds_partition_dt",
                           F.hll_sketch_estimate("__sketch").cast("bigint").alias("customers_approx"))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with orders on at least two days: the number of order days,
    the longest gap in days between consecutive order days, and the day that
    gap started (the earliest such day on ties). Orders count at their latest
    version; orders without a customer are ignored.

    Rows are first reduced to distinct (customer, day) pairs, combined
    map-side, so even a customer holding a third of all orders reaches the
    per-customer window with at most one row per calendar day.
    """
    current = latest_versions(load(spark, data_dir, "purchase_orders").select(
        "order_id", "customer_id", "order_ts", "ingested_at"))
    days = (current.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.to_date("order_ts").alias("day")).distinct())
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w))).withColumn(
        "gap_start", F.lag("day").over(w))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.max("gap").alias("longest_gap_days"),
        F.min_by("gap_start", F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("gap_start"))))
        .alias("longest_gap_start"),
    ).where(F.col("order_days") >= 2)


def _changed(col: str) -> F.Column:
    """True when the values of ``col`` in a group differ (NULL counts as a value)."""
    c = F.col(col)
    differs = F.coalesce(F.min(c) != F.max(c), F.lit(False))
    mixed = F.max(c.isNull().cast("int")) + F.max(c.isNotNull().cast("int")) == 2
    return differs | mixed


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: how many versions were delivered, the first and last arrival,
    and whether the amount or the status changed between versions.

    One aggregation by order id (combined map-side); re-deliveries of a
    version count once.
    """
    feed = load(spark, data_dir, "purchase_orders")
    return feed.groupBy("order_id").agg(
        F.count_distinct("ingested_at").alias("versions"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        _changed("amount").alias("amount_changed"),
        _changed("order_status").alias("status_changed"))


def customer_master_validation(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Check every customer row; write valid rows to the clean table and the
    others to quarantine. Returns the per-row flags."""
    checked = customer_checks(load(spark, data_dir, "customer_master"))
    root = output_root or fresh_path(spark, "customer_validation")
    data_cols = [c for c in checked.columns if c not in ("bad_email", "bad_age", "bad_status", "is_valid")]
    write_frame(checked.where(F.col("is_valid")).select(*data_cols), f"{root}/clean")
    write_frame(checked.where(~F.col("is_valid")), f"{root}/quarantine")
    return checked.select("customer_id", "bad_email", "bad_age", "bad_status", "is_valid")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

_LATEST = "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1"

ORDER_FEED_INGEST_SQL = "SELECT * FROM purchase_orders WHERE customer_id IS NOT NULL AND amount IS NOT NULL"
ORDER_LATEST_VERSIONS_SQL = f"SELECT * FROM purchase_orders {_LATEST}"
ORDER_UPSERT_MERGE_SQL = f"SELECT * FROM purchase_orders WHERE ds_partition_dt <= DATE '2024-11-11' {_LATEST}"
ORDER_ORPHAN_CHECK_SQL = f"""
WITH cur AS (SELECT * FROM purchase_orders {_LATEST})
SELECT order_id, customer_id, 'missing_customer_id' AS reason FROM cur WHERE customer_id IS NULL
UNION ALL
SELECT order_id, customer_id, 'unknown_customer' FROM cur
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master)
"""
ORDER_BAND_DISTRIBUTION_SQL = f"""
WITH cur AS (SELECT * FROM purchase_orders {_LATEST}),
hit AS (SELECT b.band_id, o.amount FROM cur o JOIN amount_bands b
          ON (b.lower_bound IS NULL OR b.lower_bound <= o.amount)
         AND (b.upper_bound IS NULL OR o.amount < b.upper_bound)
        WHERE o.amount IS NOT NULL)
SELECT b.band_id, b.band_name, CAST(count(h.amount) AS BIGINT) AS orders,
       CAST(COALESCE(sum(h.amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM amount_bands b LEFT JOIN hit h ON b.band_id = h.band_id
GROUP BY b.band_id, b.band_name
"""
CUSTOMER_ORDER_GAPS_SQL = f"""
WITH cur AS (SELECT * FROM purchase_orders {_LATEST}),
d AS (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM cur WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, day, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap_start FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_days,
       CAST(max(date_diff('day', gap_start, day)) AS INTEGER) AS longest_gap_days,
       arg_min(gap_start, (-date_diff('day', gap_start, day), gap_start)) FILTER (WHERE gap_start IS NOT NULL)
         AS longest_gap_start
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""
ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions, min(ingested_at) AS first_arrival,
       max(ingested_at) AS last_arrival,
       COALESCE(min(amount) <> max(amount), false) OR (bool_or(amount IS NULL) AND bool_or(amount IS NOT NULL))
         AS amount_changed,
       COALESCE(min(order_status) <> max(order_status), false)
         OR (bool_or(order_status IS NULL) AND bool_or(order_status IS NOT NULL)) AS status_changed
FROM purchase_orders GROUP BY order_id
"""
CUSTOMER_MASTER_VALIDATION_SQL = """
WITH f AS (
  SELECT customer_id,
         email IS NOT NULL AND NOT (length(trim(email)) - length(replace(trim(email), '@', '')) = 1
                                    AND NOT starts_with(trim(email), '@') AND NOT ends_with(trim(email), '@'))
           AS bad_email,
         age IS NOT NULL AND NOT (age BETWEEN 0 AND 120) AS bad_age,
         status IS NULL OR lower(trim(status)) NOT IN ('active', 'inactive', 'closed', 'suspended') AS bad_status
  FROM customer_master)
SELECT *, NOT (bad_email OR bad_age OR bad_status) AS is_valid FROM f
"""
