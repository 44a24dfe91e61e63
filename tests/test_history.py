"""Datasets as of past dates: what orders add, and how the two views of a date are brought together."""

import datetime as dt

from rowlabel.plans.history import _order_entries, label_restatement_report


def test_order_entries_of_repeated_and_changed_versions(spark):
    day, first, second = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6), dt.datetime(2024, 3, 1)
    rows = [(1, 10, first, 5, day, 0), (1, 10, first, 5, day, 0), (1, 10, second, 8, day, 2), (1, 10, second, 8, day, 2),  # changed, each version twice
            (1, 11, first, None, day, 0), (1, 11, second, 4, day, 2),  # without an amount at first
            (2, 12, first, 7, day, 0), (2, 12, second, None, day, 2)]  # without one at last
    orders = spark.createDataFrame(rows, "customer_id long, order_id long, ingested_at timestamp_ntz, amount long, date date, k int").repartition(3)

    def entries(as_known):
        found = _order_entries(orders, as_known).select("customer_id", "k", "date", "amount", "n").collect()
        return sorted((r["customer_id"], r["k"], r["n"], r["amount"] is not None, r["amount"] or 0) for r in found if r["date"] == day)

    assert entries(True) == [(1, 0, 1, True, 0), (1, 0, 1, True, 5), (1, 2, 0, True, 3), (1, 2, 0, True, 4), (2, 0, 1, True, 7), (2, 2, 0, True, -7)]
    assert entries(False) == [(1, 2, 1, True, 4), (1, 2, 1, True, 8), (2, 2, 1, False, 0)]


def test_restatements_read_orders_once_and_never_shuffle_dated_rows(spark, sf001):
    report = label_restatement_report(spark, sf001)
    assert report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert sum("FileScan" in line and "order_ts" in line for line in plan) == 1
    assert not [line for line in plan if "Exchange" in line and "run_date" in line]
