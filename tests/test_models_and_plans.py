"""Tree models (held-out accuracy, importances, node tables), metrics against
MLlib's evaluator, and the shape of the physical plans."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from rowlabel.ml.metrics import class_report, confusion
from rowlabel.ml.models import MODEL_NAMES, fit, importances, predictions, spread_over_cores, tree_nodes
from rowlabel.operators.rules import apply_rules
from rowlabel.plans import assembly, labelling, models
from rowlabel.specs import Rule


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return models.prepared(spark, sf001)


def majority_share(test):
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_each_model_beats_the_majority_class(spark, prepared, name):
    test = models._test(prepared)
    model, secs = fit(name, models._train(prepared))
    pairs = predictions(model, test)
    acc = pairs.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert secs > 0
    assert acc > majority_share(test)
    probs = [r["probability_1"] for r in pairs.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_importances_sum_to_one_and_rank(spark, prepared):
    model, _ = fit("decision_tree", models._train(prepared))
    imp = importances(spark, {"decision_tree": model}, prepared.features).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, len(prepared.features) + 1))


def test_tree_nodes_form_the_top_of_the_tree(spark, prepared):
    model, _ = fit("decision_tree", models._train(prepared))
    nodes = tree_nodes(spark, model, prepared.features, 2).collect()
    roots = [n for n in nodes if n["parent_id"] is None]
    assert len(roots) == 1 and roots[0]["depth"] == 0
    by_id = {n["node_id"]: n for n in nodes}
    for n in nodes:
        if n["parent_id"] is not None:
            assert by_id[n["parent_id"]]["depth"] == n["depth"] - 1
        if n["feature"] is not None:
            assert n["feature"] in prepared.features
            if n["depth"] < 2:
                assert sum(1 for m in nodes if m["parent_id"] == n["node_id"]) == 2


def test_metrics_agree_with_mllib_evaluator(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (1.0, 1.0)]
    pairs = spark.createDataFrame(rows, "label double, prediction double")
    rep = {r["row_name"]: r for r in class_report(pairs, [0.0, 1.0]).collect()}
    ev = MulticlassClassificationEvaluator
    assert rep["weighted avg"]["f1"] == pytest.approx(ev(metricName="f1").evaluate(pairs))
    assert rep["weighted avg"]["precision"] == pytest.approx(ev(metricName="weightedPrecision").evaluate(pairs))
    assert rep["1.0"]["recall"] == pytest.approx(
        ev(metricName="recallByLabel", metricLabel=1.0).evaluate(pairs))
    grid = {(r["label"], r["prediction"]): r["count"] for r in confusion(pairs, [0.0, 1.0]).collect()}
    assert grid == {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_zero_denominators_give_zero(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 1)], "label long, prediction long")
    rep = {r["row_name"]: r for r in class_report(pairs, [0, 1]).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["f1"] == 0.0 and rep["0"]["support"] == 0


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_adds_no_shuffle_and_no_python(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS x")
    rules = [Rule(f"r{i}", f"x = {i % 7} AND id > {i}", f"L{i}", i % 3) for i in range(200)]
    plan = plan_text(apply_rules(df, rules).frame)
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(assembly.filter_run_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(ds_partition_dt), EqualTo(ds_partition_dt" in plan


def test_rollup_prunes_columns_and_combines_map_side(spark, sf001):
    plan = plan_text(labelling.entity_rollup(spark, sf001))
    scan = [line for line in plan.splitlines() if "purchase_orders" in line][0]
    assert "note" not in scan and "order_status" not in scan
    assert "partial_sum" in plan or "partial_max_by" in plan


def test_gap_window_runs_on_distinct_customer_days(spark, sf001):
    from rowlabel.plans import orders
    plan = plan_text(orders.customer_order_gaps(spark, sf001))
    window_at = plan.index("Window [")
    # below the per-customer window sits the (customer, day) de-duplication
    assert "HashAggregate(keys=[customer_id" in plan[window_at:]


def test_skewed_left_join_has_no_outer_join(spark, sf001):
    plan = plan_text(assembly.join_left_enrich(spark, sf001))
    assert "LeftOuter" not in plan and "Inner" in plan and "LeftAnti" in plan


def test_rollup_for_two_dates_reads_orders_once(spark, sf001):
    from rowlabel.plans import scenarios
    plan = plan_text(scenarios.label_change_between_runs(spark, sf001))
    assert plan.count("purchase_orders.parquet") == 1


def test_band_lookup_is_an_equi_join(spark):
    from rowlabel.operators.joins import band_lookup
    values = spark.range(1000).selectExpr("id", "CAST(id AS DOUBLE) AS amount")
    bands = spark.createDataFrame([(0, "low", None, 100.0), (1, "mid", 100.0, 500.0), (2, "top", 500.0, None)],
                                  "band_id int, band_name string, lower_bound double, upper_bound double")
    found = band_lookup(values, bands, "amount")
    plan = plan_text(found)
    assert "NestedLoopJoin" not in plan and "__bucket" in plan
    assert found.count() == 1000


def test_training_rows_in_one_file_keep_all_cores_busy(spark):
    with spread_over_cores(spark.range(1000).coalesce(1)) as rows:
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == spark.sparkContext.defaultParallelism


def test_a_model_fits_on_rows_dealt_over_all_cores(spark, prepared, monkeypatch):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            return self

        def copy(self):
            return self

    monkeypatch.setattr("rowlabel.ml.models.estimator", lambda *_: Recorder())
    fit("random_forest", models._train(prepared).coalesce(1))
    assert seen == [spark.sparkContext.defaultParallelism]
