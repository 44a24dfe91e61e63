"""Dataset-assembly jobs: projections, filters, predicates and every join shape.

These are the building blocks a dataset spec is made of, each run over the
customer, order, feature, snapshot and band tables of a data folder.
"""

from __future__ import annotations

from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalised
from ..operators.filters import (filter_equality as _filter_equality, filter_run_date as _filter_run_date,
                                 predicate_operators, predicate_regex as _predicate_regex,
                                 predicate_sql as _predicate_sql)
from ..operators.joins import (band_lookup, join_chain, join_step, join_using as _join_using,
                               left_join_split)
from ..operators.select import select_alias as _select_alias, select_positional as _select_positional
from ..operators.versions import latest_versions
from ..specs import Operator
from ..tables import load
from .labelling import ENTITY_ROLLUP_SQL, RUN_DATE, entity_rollup


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def select_alias(spark: SparkSession, data_dir: str,
                 mapping: Sequence[tuple[str, str]] = (("customer_id", "id"), ("customer_name", "name"),
                                                       ("segment", "seg"))) -> DataFrame:
    """Customers with columns kept and renamed by an ordered mapping."""
    return _select_alias(_t(spark, data_dir, "customer_master"), mapping)


def select_positional(spark: SparkSession, data_dir: str,
                      columns: Sequence[str] = ("customer_id", "email", "age"),
                      aliases: Sequence[str] = ("id", "mail", "years")) -> DataFrame:
    """Customers with columns kept and renamed by two parallel lists."""
    return _select_positional(_t(spark, data_dir, "customer_master"), columns, aliases)


def filter_equality(spark: SparkSession, data_dir: str,
                    conditions: Mapping[str, Any] | None = None) -> DataFrame:
    """Status snapshot rows of one day with live status (values typed per column)."""
    conditions = conditions or {"ds_partition_dt": RUN_DATE, "ds_record_status": 1}
    return _filter_equality(_t(spark, data_dir, "status_snapshots"), conditions)


def filter_run_date(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Order rows that arrived on the run date (its arrival partition)."""
    return _filter_run_date(_t(spark, data_dir, "purchase_orders"), run_date)


def predicate_sql(spark: SparkSession, data_dir: str,
                  condition: str = "lower(trim(status)) = 'active' AND (age >= 65 OR segment = 'A')") -> DataFrame:
    """Customers for which a Spark SQL boolean expression is true."""
    return _predicate_sql(_t(spark, data_dir, "customer_master"), condition).select(
        "customer_id", "customer_name")


def predicate_range(spark: SparkSession, data_dir: str, lo: Any = 3000, hi: Any = 8000,
                    inclusive: bool = False) -> DataFrame:
    """Customers whose total order value lies within bounds (strict by default)."""
    op = Operator("range", "total_order_value", lo, hi, inclusive)
    return predicate_operators(entity_rollup(spark, data_dir), [op]).select(
        "customer_id", "total_order_value")


def predicate_count(spark: SparkSession, data_dir: str, lo: Any = 5, hi: Any = None,
                    inclusive: bool = False) -> DataFrame:
    """Customers whose existing order count lies within bounds; no aggregation."""
    op = Operator("count", "order_count", lo, hi, inclusive)
    return predicate_operators(entity_rollup(spark, data_dir), [op]).select("customer_id", "order_count")


def predicate_regex(spark: SparkSession, data_dir: str, column: str = "note",
                    pattern: str = "refund|return(ed)?") -> DataFrame:
    """Order rows whose note contains a regex match (unanchored, case-sensitive)."""
    return _predicate_regex(_t(spark, data_dir, "purchase_orders"), column, pattern).select(
        "order_id", "ingested_at")


def join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with their customer's name (inner, one column pair)."""
    j = join_chain([_t(spark, data_dir, "purchase_orders"), _t(spark, data_dir, "customer_master")],
                   ["o", "c"], [[("o.customer_id", "==", "c.customer_id")]], "inner")
    return j.select("o.order_id", "o.customer_id", "c.customer_name")


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and name snapshots joined on id and day (two ANDed equalities)."""
    j = join_chain([_t(spark, data_dir, "status_snapshots"), _t(spark, data_dir, "name_snapshots")], ["a", "b"],
                   [[("a.id", "==", "b.id"), ("a.ds_partition_dt", "==", "b.ds_partition_dt")]], "inner")
    return j.select(F.col("a.id").alias("id"), "a.ds_partition_dt", "a.ds_record_status", "b.name")


def join_theta(spark: SparkSession, data_dir: str, op: str = "<=") -> DataFrame:
    """Band pairs where the first band ends at or below the second's start
    (operator a parameter). The band table is tiny, so a nested loop is fine."""
    bands = _t(spark, data_dir, "amount_bands")
    j = join_chain([bands, bands], ["a", "b"], [[("a.upper_bound", op, "b.lower_bound")]], "inner")
    return j.select(F.col("a.band_id").alias("low_band"), F.col("b.band_id").alias("high_band"))


def join_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order's amount band (half-open intervals, NULL = unbounded)."""
    orders = latest_versions(_t(spark, data_dir, "purchase_orders").select("order_id", "amount", "ingested_at"))
    return band_lookup(orders, _t(spark, data_dir, "amount_bands"), "amount").select(
        "order_id", "amount", "band_name")


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders -> customers -> account features, each step on an earlier alias."""
    j = join_chain([_t(spark, data_dir, "purchase_orders"), _t(spark, data_dir, "customer_master"),
                    _t(spark, data_dir, "account_features")], ["o", "c", "f"],
                   [[("o.customer_id", "==", "c.customer_id")], [("c.customer_id", "==", "f.customer_id")]],
                   "inner")
    return j.select("o.order_id", "c.customer_name", "f.customer_segment", "f.high_casa_customer")


def join_outer(spark: SparkSession, data_dir: str, how: str = "full") -> DataFrame:
    """Segment-C customers and segment-C feature rows, filtered first, then
    outer-joined (type a parameter: left, right or full)."""
    c = _t(spark, data_dir, "customer_master").where(F.col("segment") == "C")
    f = _t(spark, data_dir, "account_features").where(F.col("customer_segment") == "C")
    j = join_chain([c, f], ["c", "f"], [[("c.customer_id", "==", "f.customer_id")]], how)
    return j.select(F.col("c.customer_id").alias("c_id"), F.col("f.customer_id").alias("f_id"))


def join_semi_anti(spark: SparkSession, data_dir: str, how: str = "left_anti") -> DataFrame:
    """Customers with no order row (``left_anti``) or with some (``left_semi``).

    The order side is reduced to distinct customer ids first; the reduction
    combines map-side, so a customer with a huge share of the orders costs
    one row per task instead of a hot join partition."""
    c = _t(spark, data_dir, "customer_master").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "purchase_orders").select("customer_id").distinct()
    return join_step(c.alias("c"), o.alias("o"), [F.col("c.customer_id") == F.col("o.customer_id")], how)


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of amount bands (the band table is a fixed, tiny definition table)."""
    bands = _t(spark, data_dir, "amount_bands")
    j = join_chain([bands, bands], ["a", "b"], [[]], "cross")
    return j.select(F.col("a.band_id").alias("a_band"), F.col("b.band_id").alias("b_band"))


def join_sql(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Orders and customers joined on SQL text: null-safe key equality and a
    LIKE on the e-mail."""
    j = join_chain([_t(spark, data_dir, "purchase_orders"), _t(spark, data_dir, "customer_master")], ["o", "c"],
                   [[("o.customer_id", "<=>", "c.customer_id"), ("c.email", "LIKE", "'%@%'")]], how, sql=True)
    return j.select("o.order_id", "o.customer_id", "c.email")


def join_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its order rows when active; a one-sided ON condition
    only removes matches, so inactive customers stay once with NULL order.

    Orders are skewed by customer, so the join is split into matched pairs
    (inner, skew-splittable) and unmatched customers (anti join against
    distinct order keys); see :func:`left_join_split`."""
    return left_join_split(
        _t(spark, data_dir, "customer_master"), _t(spark, data_dir, "purchase_orders"), "c", "o",
        ["c.customer_id = o.customer_id", "lower(trim(c.status)) = 'active'"], ["customer_id"],
        [("c.customer_id", "customer_id"), ("c.status", "status"), ("o.order_id", "order_id")])


def join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left-joined to feature rows on the shared customer_id column."""
    c = _t(spark, data_dir, "customer_master").select("customer_id", "customer_name")
    f = _t(spark, data_dir, "account_features").select("customer_id", "high_casa_customer")
    return _join_using(c, f, ["customer_id"], "left")


def join_per_step(spark: SparkSession, data_dir: str, day: str = RUN_DATE) -> DataFrame:
    """Base customers; step 1 left-joins features, step 2 inner-joins the day's
    status snapshot, each step with its own conditions and type."""
    j = join_chain(
        [_t(spark, data_dir, "customer_master"), _t(spark, data_dir, "account_features"),
         _t(spark, data_dir, "status_snapshots")], ["c", "f", "s"],
        [[("c.customer_id", "=", "f.customer_id")],
         [("c.customer_id", "=", "s.id"), ("s.ds_partition_dt", "=", f"DATE'{day}'")]],
        ["left", "inner"], sql=True)
    return j.select("c.customer_id", "f.high_casa_customer", "s.ds_record_status")


def active_customers(df: DataFrame) -> DataFrame:
    """Customers whose status, trimmed and lower-cased, is 'active'."""
    return df.where(normalised("status") == "active")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

SELECT_ALIAS_SQL = "SELECT customer_id AS id, customer_name AS name, segment AS seg FROM customer_master"
SELECT_POSITIONAL_SQL = "SELECT customer_id AS id, email AS mail, age AS years FROM customer_master"
FILTER_EQUALITY_SQL = """
SELECT * FROM status_snapshots WHERE ds_partition_dt = DATE '2024-11-11' AND ds_record_status = 1
"""
FILTER_RUN_DATE_SQL = "SELECT * FROM purchase_orders WHERE ds_partition_dt = DATE '2024-11-11'"
PREDICATE_SQL_SQL = """
SELECT customer_id, customer_name FROM customer_master
WHERE lower(trim(status)) = 'active' AND (age >= 65 OR segment = 'A')
"""
PREDICATE_RANGE_SQL = f"""
SELECT customer_id, total_order_value FROM ({ENTITY_ROLLUP_SQL})
WHERE total_order_value > 3000 AND total_order_value < 8000
"""
PREDICATE_COUNT_SQL = f"SELECT customer_id, order_count FROM ({ENTITY_ROLLUP_SQL}) WHERE order_count > 5"
PREDICATE_REGEX_SQL = """
SELECT order_id, ingested_at FROM purchase_orders WHERE regexp_matches(note, 'refund|return(ed)?')
"""
JOIN_EQUI_SQL = """
SELECT o.order_id, o.customer_id, c.customer_name
FROM purchase_orders o JOIN customer_master c ON o.customer_id = c.customer_id
"""
JOIN_COMPOSITE_SQL = """
SELECT a.id, a.ds_partition_dt, a.ds_record_status, b.name
FROM status_snapshots a JOIN name_snapshots b ON a.id = b.id AND a.ds_partition_dt = b.ds_partition_dt
"""
JOIN_THETA_SQL = """
SELECT a.band_id AS low_band, b.band_id AS high_band
FROM amount_bands a JOIN amount_bands b ON a.upper_bound <= b.lower_bound
"""
JOIN_RANGE_SQL = """
WITH cur AS (SELECT * FROM purchase_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
SELECT o.order_id, o.amount, b.band_name
FROM cur o JOIN amount_bands b
  ON (b.lower_bound IS NULL OR b.lower_bound <= o.amount) AND (b.upper_bound IS NULL OR o.amount < b.upper_bound)
WHERE o.amount IS NOT NULL
"""
JOIN_MULTIWAY_SQL = """
SELECT o.order_id, c.customer_name, f.customer_segment, f.high_casa_customer
FROM purchase_orders o JOIN customer_master c ON o.customer_id = c.customer_id
JOIN account_features f ON c.customer_id = f.customer_id
"""
JOIN_OUTER_SQL = """
SELECT c.customer_id AS c_id, f.customer_id AS f_id
FROM (SELECT * FROM customer_master WHERE segment = 'C') c
FULL JOIN (SELECT * FROM account_features WHERE customer_segment = 'C') f ON c.customer_id = f.customer_id
"""
JOIN_SEMI_ANTI_SQL = """
SELECT customer_id, customer_name FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_id = c.customer_id)
"""
JOIN_CROSS_SQL = "SELECT a.band_id AS a_band, b.band_id AS b_band FROM amount_bands a CROSS JOIN amount_bands b"
JOIN_SQL_SQL = """
SELECT o.order_id, o.customer_id, c.email
FROM purchase_orders o JOIN customer_master c
  ON o.customer_id IS NOT DISTINCT FROM c.customer_id AND c.email LIKE '%@%'
"""
JOIN_LEFT_ENRICH_SQL = """
SELECT c.customer_id, c.status, o.order_id
FROM customer_master c LEFT JOIN purchase_orders o
  ON c.customer_id = o.customer_id AND lower(trim(c.status)) = 'active'
"""
JOIN_USING_SQL = """
SELECT customer_id, c.customer_name, f.high_casa_customer
FROM customer_master c LEFT JOIN account_features f USING (customer_id)
"""
JOIN_PER_STEP_SQL = """
SELECT c.customer_id, f.high_casa_customer, s.ds_record_status
FROM customer_master c LEFT JOIN account_features f ON c.customer_id = f.customer_id
JOIN status_snapshots s ON c.customer_id = s.id AND s.ds_partition_dt = DATE '2024-11-11'
"""
