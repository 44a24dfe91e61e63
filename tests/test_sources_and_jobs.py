"""Sources, sinks, the config table, scenario runs and upserts."""

import json

import pytest
from pyspark.sql import functions as F

from rowlabel.operators.merge import merge_days, merged_days, read_target
from rowlabel.operators.quality import customer_checks, orphan_rows, value_conflicts
from rowlabel.plans import engine as eng
from rowlabel.session import fresh_path, shared_root
from rowlabel.sources.config_table import config_from_table, config_rows, save_config
from rowlabel.sources.readers import Source, bind_sources
from rowlabel.sources.writers import count_output, write_frame
from rowlabel.tables import load, table_path


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root and fresh_path(spark, "x").startswith(root)


def test_bind_sources_checks_everything_before_reading(spark, sf001):
    good = table_path(sf001, "amount_bands")
    with pytest.raises(ValueError):
        bind_sources(spark, [("a", "file", good), ("a", "file", good)])
    with pytest.raises(ValueError):
        bind_sources(spark, [("a", "stream", good)])
    with pytest.raises(ValueError):
        bind_sources(spark, [("a", "file", good), ("b", "file", "/nowhere/x.json")])
    bound = bind_sources(spark, [Source("bands", "file", good), {"name": "f", "frame": spark.range(3)}])
    assert bound["bands"].count() == 7 and bound["f"].count() == 3


def test_write_modes_and_output_count(spark):
    df = spark.range(5)
    path = fresh_path(spark, "modes")
    assert count_output(spark, path) == 0
    write_frame(df, path)
    assert count_output(spark, path) == 5
    write_frame(df, path, mode="append")
    assert spark.read.parquet(path).count() == 10
    write_frame(df, path, mode="ignore")
    assert spark.read.parquet(path).count() == 10
    with pytest.raises(Exception):
        write_frame(df, path, mode="errorifexists")
    with pytest.raises(ValueError):
        write_frame(df, path, fmt="excel")


def test_config_round_trip_and_overwrite(spark, sf001):
    config = config_from_table(load(spark, sf001, "engine_config"))
    path = fresh_path(spark, "cfg")
    save_config(spark, config, "rowlabel_test_config", path)
    table = save_config(spark, config, "rowlabel_test_config", path)
    assert table.count() == sum(len(v) for v in config.values())
    assert config_from_table(table) == config
    assert ("global", "run_date", json.dumps("2024-11-11")) in config_rows(config)


def test_all_scenarios_isolates_failures_and_resumes(spark, sf001):
    engine = eng.load_engine(spark, sf001)
    root = fresh_path(spark, "scen-test")
    first = eng.run_all_scenarios(spark, engine, sf001, root, run_id="r1", stop_after=1)
    assert len(first) == 1 and first[0].succeeded
    again = eng.run_all_scenarios(spark, engine, sf001, root, run_id="r1")
    status = {r.scenario: r for r in again}
    assert status[first[0].scenario].resumed
    assert status["ghost_scenario"].succeeded is False and status["ghost_scenario"].rows_written is None
    n_customers = load(spark, sf001, "customer_master").count()
    assert status["churn_watch"].rows_written == n_customers
    assert spark.read.json(f"{root}/churn_watch").count() == n_customers
    assert status["inactive_customers"].skipped_rules and sorted(
        r for r, _ in status["inactive_customers"].skipped_rules) == ["INA-03", "INA-04", "INA-05"]
    logged = {r["scenario"]: r["skipped_rules"] for r in eng.run_log(spark, root).collect()}
    assert sorted(logged["inactive_customers"]) == ["INA-03", "INA-04", "INA-05"]


def test_upsert_merge_is_idempotent_and_batch_size_free(spark):
    rows = [  # made-up order versions over four arrival days
        (1, 10, "2024-01-01 10:00:00", 5.0, "2024-01-01 11:00:00", "2024-01-01"),
        (1, 10, "2024-01-01 10:00:00", 0.0, "2024-01-03 09:00:00", "2024-01-03"),
        (2, 11, "2024-01-02 10:00:00", 7.0, "2024-01-02 10:30:00", "2024-01-02"),
        (2, 11, "2024-01-02 10:00:00", 7.0, "2024-01-02 10:30:00", "2024-01-02"),
        (3, None, "2024-01-03 10:00:00", None, "2024-01-04 10:30:00", "2024-01-04"),
        (1, 10, "2024-01-01 10:00:00", 9.0, "2024-01-05 09:00:00", "2024-01-05"),
    ]
    feed = spark.createDataFrame(rows, "order_id long, customer_id long, order_ts string, amount double, "
                                       "ingested_at string, ds_partition_dt string").select(
        "order_id", "customer_id", F.col("order_ts").cast("timestamp_ntz").alias("order_ts"), "amount",
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("ds_partition_dt").cast("date").alias("ds_partition_dt"))
    one = fresh_path(spark, "merge-one")
    merge_days(spark, feed, one, "2024-01-04")
    daily = fresh_path(spark, "merge-daily")
    merge_days(spark, feed, daily, "2024-01-02", days_per_batch=1)
    report = merge_days(spark, feed, daily, "2024-01-04", days_per_batch=1)
    assert report.merged_days == ["2024-01-03", "2024-01-04"]
    again = merge_days(spark, feed, daily, "2024-01-04")
    assert again.merged_days == [] and again.batches == 0
    want = {(1, 0.0), (2, 7.0), (3, None)}
    for target in (one, daily):
        got = {(r["order_id"], r["amount"]) for r in read_target(spark, target).collect()}
        assert got == want
    assert merged_days(spark, daily) == {"2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"}


def test_quality_checks_on_odd_values(spark):
    # made-up customer rows with bad and borderline values
    rows = [(1, " A@B.COM ", 30, " Active "), (2, "a@@b", 150, "gone"), (3, None, None, None),
            (4, "@b", -1, "closed"), (5, "ab", 0, "SUSPENDED"), (6, "a@", 120, "inactive")]
    df = spark.createDataFrame(rows, "customer_id long, email string, age long, status string")
    got = {r["customer_id"]: (r["bad_email"], r["bad_age"], r["bad_status"], r["is_valid"])
           for r in customer_checks(df).collect()}
    assert got == {1: (False, False, False, True), 2: (True, True, True, False), 3: (False, False, True, False),
                   4: (True, True, False, False), 5: (True, False, False, False), 6: (True, False, False, False)}


def test_orphans_and_conflicts(spark):
    orders = spark.createDataFrame([(1, None), (2, 7), (3, 8)], "order_id long, customer_id long")
    customers = spark.createDataFrame([(7,)], "customer_id long")
    got = sorted((r["order_id"], r["reason"]) for r in orphan_rows(orders, customers).collect())
    assert got == [(1, "missing_customer_id"), (3, "unknown_customer")]
    snaps = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, None), (3, 0), (3, 2), (3, 2)], "id long, s int")
    got = sorted((r["id"], tuple(r["statuses"])) for r in value_conflicts(snaps, ["id"], "s").collect())
    assert got == [(2, (None, 1)), (3, (0, 2))]


def test_rollup_for_several_dates_equals_separate_rollups(spark, sf001):
    from rowlabel.operators.rollup import attach_rollup, order_rollup, order_rollup_by_date
    customers = load(spark, sf001, "customer_master").select("customer_id")
    orders = load(spark, sf001, "purchase_orders")
    dates = ["2023-06-30", "2024-11-11"]
    both = attach_rollup(customers, order_rollup_by_date(orders, dates), dates)
    for k, d in enumerate(dates):
        one = attach_rollup(customers, order_rollup(orders, d), d)
        cols = ["total_order_value", "order_count", "last_order_date", "days_since_last_order"]
        got = both.select("customer_id", *[F.col(f"{c}__{k}").alias(c) for c in cols])
        assert got.exceptAll(one).isEmpty() and one.exceptAll(got).isEmpty()


def test_backfill_rerun_replaces_only_its_partitions(spark, sf001):
    from rowlabel.plans.etl import snapshot_etl_backfill
    path = fresh_path(spark, "backfill-test")
    full = snapshot_etl_backfill(spark, sf001, "2024-11-01", "2024-11-14", output_path=path).count()
    again = snapshot_etl_backfill(spark, sf001, "2024-11-11", "2024-11-11", output_path=path)
    assert again.count() == full
    days = {r[0].isoformat() for r in again.select("run_date").distinct().collect()}
    assert "2024-11-01" in days and "2024-11-14" in days


def test_ingest_quarantines_rows_with_reasons(spark, odd):
    from rowlabel.plans.orders import ingest_orders
    root = fresh_path(spark, "ingest-test")
    good = ingest_orders(spark, table_path(odd, "purchase_orders"), f"{root}/curated", f"{root}/quarantine")
    bad = spark.read.parquet(f"{root}/quarantine")
    total = load(spark, odd, "purchase_orders").count()
    assert good.count() + bad.count() == total
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_customer_id", "missing_amount"} and reasons
    assert bad.where("customer_id IS NOT NULL AND amount IS NOT NULL").count() == 0


def test_rule_outputs_are_written_per_rule(spark, sf001):
    engine = eng.load_engine(spark, sf001)
    root = fresh_path(spark, "rule-outputs")
    paths = eng.write_rule_outputs(spark, engine, "high_value_customers", sf001, root)
    assert sorted(paths) == ["HVC-01", "HVC-03", "HVC-04"]
    hv1 = spark.read.parquet(paths["HVC-01"])
    assert hv1.columns == ["rule_id", "customer_id", "total_order_value"]
    assert hv1.where("total_order_value <= 8000").count() == 0
    assert spark.read.parquet(paths["HVC-04"]).columns == ["rule_id", "customer_id", "days_since_last_order"]


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    from rowlabel.sources.readers import read_if_there
    assert read_if_there(spark.read.format("parquet"), str(tmp_path / "nothing")) is None

    class Failing:
        def load(self, path):
            raise OSError("the store timed out")

    with pytest.raises(OSError):
        read_if_there(Failing(), "x")
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_there(spark.read.format("parquet"), str(tmp_path / "bad"))


def test_csv_output_keeps_spaces_around_text(spark, tmp_path):
    path = str(tmp_path / "names")
    write_frame(spark.createDataFrame([("  Zoe ",), ('a "b", c',)], "name string"), path, "csv")
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert {r["name"] for r in back.collect()} == {"  Zoe ", 'a "b", c'}
