"""Plain configurations, edited rule sets, repeated runs and group aggregates in rules."""

import copy

import pytest
from pyspark.sql import functions as F

from rowlabel.ml.order_features import ORDER_FEATURES, order_features
from rowlabel.operators.rules import apply_rules
from rowlabel.plans import labelling, models, rule_sets
from rowlabel.plans import engine as eng
from rowlabel.session import fresh_path
from rowlabel.specs import EtlJobSpec, NamedCondition, Rule


def test_text_join_conditions_are_not_taken_for_triples():
    job = {"tables": ["t", "u", "v", "w"], "join_conditions": ["t.a = u.a", "t.a = v.a", "v.b = w.b AND v.c > 1"], "join_type": ["left"] * 4,
           "columns_alias": {"t.a": "a", "w.b": "b"}}
    spec = EtlJobSpec.from_dict(job)
    assert spec.join_conditions == (("t.a = u.a",), ("t.a = v.a",), ("v.b = w.b AND v.c > 1",))
    assert (spec.selected_columns, spec.columns_alias, spec.join_types) == (("t.a", "w.b"), ("a", "b"), ("left",) * 3)
    one = EtlJobSpec.from_dict({"tables": ["t", "u"], "join_conditions": ["t.a", "==", "u.a"], "selected_columns": ["t.a"]})
    assert one.join_conditions == ((("t.a", "==", "u.a"),),)
    with pytest.raises(ValueError, match="ftype"):
        EtlJobSpec.from_dict({**job, "ftype": ["table", "stream", "file", "file"]})


def test_a_rule_id_given_twice_is_refused(spark, sf001):
    config = copy.deepcopy(rule_sets.PLAIN_CONFIG)
    config["scenarios"][0]["rules"] *= 2
    with pytest.raises(ValueError, match="HV001"):
        eng.Engine(config).scenario("high_value_customers")
    with pytest.raises(RuntimeError, match="HV001"):
        rule_sets.plain_config_scenarios_job(spark, sf001, config)
    with pytest.raises(ValueError, match="names"):
        eng.Engine({"scenarios": [{"name": "a"}, {"name": "a"}]})


def test_rules_of_the_scenario_come_before_stored_ones(spark):
    stored = spark.createDataFrame([("s", "B", "true", "stored")], "scenario string, rule_id string, condition string, classification string")
    engine = eng.Engine({"scenarios": [{"name": "s", "rules": [{"rule_id": "C", "condition": "true", "classification": "own"}]}]}, stored)
    assert [r.rule_id for r in engine.scenario("s").rules] == ["C", "B"]
    assert eng.label_scenario(spark.range(1), engine.scenario("s")).frame.first()["classification"] == "stored"


def test_edits_must_fit_the_rules():
    rules = [Rule("A", "x > 1", "one", 3), Rule("B", "x > 2", "two")]
    after = rule_sets.edited_rules(rules, {"change": {"A": {"condition": "x > 5"}}, "remove": ["B"], "add": [{"rule_id": "C", "condition": "true"}]})
    assert [(r.rule_id, r.condition, r.priority) for r in after] == [("A", "x > 5", 3), ("C", "true", None)]
    assert rules[0].condition == "x > 1"
    for edits in ({"change": {"Z": {}}}, {"remove": ["Z"]}, {"add": [{"rule_id": "A"}]}):
        with pytest.raises(ValueError):
            rule_sets.edited_rules(rules, edits)


def test_a_repeated_append_leaves_the_rows_of_one_run(spark, sf001):
    """A run that stopped after writing, before it was logged, is simply run again."""
    engine, root = eng.load_engine(spark, sf001), fresh_path(spark, "appends")
    first = eng.run_scenario(spark, engine, "order_risk", sf001, root, run_id="monday")
    again = eng.run_scenario(spark, engine, "order_risk", sf001, root, run_id="monday")
    columns = engine.scenario("order_risk").output.columns
    assert eng.read_output(spark, again, "parquet", columns).count() == first.rows_written == again.rows_written
    other = eng.run_scenario(spark, engine, "order_risk", sf001, root, run_id="tuesday")
    assert eng.read_output(spark, other, "parquet", columns).count() == 2 * first.rows_written


def test_group_aggregates_in_rules_need_no_window(spark, sf001):
    plan = labelling.classify_from_rule_tables(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    rows = spark.createDataFrame([(1, "a", 1.0), (2, "a", 9.0), (3, None, 2.0), (4, None, 8.0), (5, "b", None)], "id long, g string, x double")
    rules = [Rule("low", "x < AVG(x) OVER (partition by g)", "low", 9), Rule("many", "flag AND count(*) OVER (PARTITION BY g, flag) > 1", "many", 5),
             Rule("first", "row_number() OVER (PARTITION BY g ORDER BY id) = 1 AND g = 'b'", "first")]
    found = apply_rules(rows, rules, [NamedCondition("flag", "x > 7")], strict=True)
    assert found.frame.columns == ["id", "g", "x", "classification"]
    assert {r["id"]: r["classification"] for r in found.frame.collect()} == {
        1: "low", 2: "Unclassified", 3: "low", 4: "Unclassified", 5: "first"}


def test_order_features_do_not_see_later_orders(spark):
    rows = [(1, "2024-01-01", 10), (1, "2024-01-01", 5), (1, "2024-03-01", None), (1, "2024-06-01", 99), (2, "2022-01-01", 1),
            (3, "2024-06-01", 1), (None, "2024-02-01", 1)]
    orders = spark.createDataFrame(rows, "customer_id long, order_date string, amount int").withColumn("order_date", F.to_date("order_date"))
    found = order_features(orders, "2024-03-31").collect()
    assert len(found) == 1
    one = found[0].asDict()
    assert {k: one[k] for k in ("customer_id", "total_order_value", "order_count", "days_since_last_order", "order_days", "average_gap",
                                "orders_90", "value_90")} == {
        "customer_id": 1, "total_order_value": 15, "order_count": 3, "days_since_last_order": 30, "order_days": 2, "average_gap": 60,
        "orders_90": 1, "value_90": 0}
    assert set(one) == {"customer_id", *ORDER_FEATURES}


def test_lapse_model_beats_the_majority(spark, sf001):
    rows = models.lapse_prediction_job(spark, sf001).collect()
    lapsed = sum(r["lapsed"] for r in rows) / len(rows)
    assert sum(r["lapsed"] == r["prediction"] for r in rows) / len(rows) > max(lapsed, 1 - lapsed)
    scores = spark.table("rowlabel_lapse_scores")
    assert scores.count() > 0 and scores.where("probability_1 NOT BETWEEN 0 AND 1").count() == 0
