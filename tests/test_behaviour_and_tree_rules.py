"""Scores, spending histories and tree rules on rows whose results are known."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rowlabel.plans import models
from rowlabel.plans.behaviour import rank_scores, unusual_orders

from .oracle import duck


def test_rank_scores_share_ties_and_skip_nulls(spark):
    values = [1, 2, 2, 2, 2, 2, 2, 3, 4, 5]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v int")
    got = rows.select("v", rank_scores(rows, ["v"])["v"].alias("score")).collect()
    assert {(r["v"], r["score"]) for r in got} == {(v, 1 + 5 * sum(w < v for w in values) // 10) for v in values} | {(None, None)}


def test_rank_scores_of_no_rows(spark):
    rows = spark.createDataFrame([], "v int")
    assert rows.select(rank_scores(rows, ["v"])["v"]).collect() == []


def test_unusual_orders_count_a_year_to_the_microsecond(spark):
    start, year = dt.datetime(2023, 1, 1), dt.timedelta(days=365)
    small = [(i, 1, start + dt.timedelta(days=i), Decimal("10.00")) for i in range(5)]

    def found(at, amount):
        orders = spark.createDataFrame([*small, (9, 1, at, Decimal(amount)), (10, 2, at, Decimal("900.00"))],
                                       "order_id long, customer_id long, order_ts timestamp_ntz, amount decimal(18,2)")
        return [(r["order_id"], r["earlier_orders"], r["usual_amount"]) for r in unusual_orders(orders).collect()]

    assert found(start + year, "50.01") == [(9, 5, 10.0)]
    assert found(start + year, "50.00") == []
    assert found(start + year + dt.timedelta(microseconds=1), "50.01") == []  # the first order is too old
    assert found(start + dt.timedelta(days=4), "900.00") == []  # an order at the same instant is no history


def test_unusual_orders_need_a_customer_and_are_read_once(spark, tmp_path):
    at = [dt.datetime(2023, 1, i + 1) for i in range(7)]
    rows = [(10 * (c or 9) + i, c, at[i], Decimal("900.00" if i > 4 else "10.00")) for c in (1, None) for i in range(6)]
    rows += [(16, 1, at[5], Decimal("40.00")), (17, 1, at[6], None)]
    spark.createDataFrame(rows, "order_id long, customer_id long, order_ts timestamp_ntz, amount decimal(18,2)").write.parquet(f"{tmp_path}/given")
    found = unusual_orders(spark.read.parquet(f"{tmp_path}/given"))
    assert [tuple(r) for r in found.collect()] == [(15, 1, at[5], Decimal("900.00"), 5, 10.0)]
    assert not [f for f in found.inputFiles() if "/given/" in f]  # orders aren't looked up again to report them


def test_tree_rules_part_all_accounts(spark, odd):
    rules = models.tree_to_rules_job(spark, odd).collect()
    con = duck(odd)
    tested = f"({models._TRAINING_SET}) WHERE {models._IS_TEST}"
    matches = " + ".join(f"coalesce(CAST(({r['condition']}) AS INTEGER), 99)" for r in rules)
    assert con.sql(f"SELECT DISTINCT {matches} FROM account_features").fetchall() == [(1,)]
    for r in rules:
        right = int(r["classification"] == "High CASA")
        assert con.sql(f"SELECT count(*), count(*) FILTER (high_casa_customer = {right}) FROM {tested} AND ({r['condition']})").fetchall() == [
            (r["matched"], r["correct"])]
    total, high = con.sql(f"SELECT count(*), count(*) FILTER (high_casa_customer = 1) FROM {tested}").fetchall()[0]
    assert sum(r["matched"] for r in rules) == total
    assert sum(r["correct"] for r in rules) > max(high, total - high)
    labels = spark.table("rowlabel_tree_labels")
    assert labels.where(F.col("rule_id").isNull()).count() == 0
