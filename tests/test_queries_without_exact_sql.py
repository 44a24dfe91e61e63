"""Jobs whose result is approximate, learned or about definitions, checked
against exact DuckDB answers within their tolerance or against known facts of
the definition tables."""

import pytest

from rowlabel.plans import labelling, models, orders, scenarios

from .oracle import duck


def test_rule_definition_check_flags_the_broken_rules(spark, sf001):
    rows = {(r["scenario"], r["rule_id"]): r["valid"] for r in scenarios.rule_definition_check(spark, sf001).collect()}
    assert len(rows) == duck(sf001).sql("SELECT count(*) FROM rule_defs").fetchall()[0][0]
    assert {k[1] for k, ok in rows.items() if not ok} == {"INA-03", "INA-04", "INA-05"}


def test_condition_definition_check_flags_the_broken_condition(spark, odd):
    rows = {r["condition_id"]: r["valid"] for r in scenarios.condition_definition_check(spark, odd).collect()}
    assert {k for k, ok in rows.items() if not ok} == {"is_broken"}


def test_skipped_rules_are_reported(spark, sf001):
    out = labelling.skip_invalid_labelling(spark, sf001)
    assert sorted(out.skipped_ids) == ["INA-03", "INA-04", "INA-05"]


def test_approx_distinct_customers_within_tolerance(spark, sf001):
    got = {r["ds_partition_dt"]: r["customers_approx"]
           for r in orders.approx_distinct_customers_per_day(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("SELECT ds_partition_dt, count(DISTINCT customer_id) FROM purchase_orders "
                                 "GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 0), (day, got[day], n)


def test_approx_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    values = {}
    for channel, amount in con.sql(
            "SELECT channel, amount FROM purchase_orders WHERE amount IS NOT NULL "
            "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1").fetchall():
        values.setdefault(channel, []).append(float(amount))
    got = orders.approx_order_amount_quantiles(spark, odd).collect()
    assert len(got) == 3 * len(values)
    for r in got:
        vals = sorted(values[r["channel"]])
        q = float(r["amount_quantile"])
        below = sum(v < q for v in vals)
        at_most = sum(v <= q for v in vals)
        target = r["p"] * len(vals)
        slack = 0.01 * len(vals) + 1
        assert below - slack <= target <= at_most + slack


def test_restart_matches_an_uninterrupted_run(spark, sf001):
    rows = scenarios.scenario_restart_after_stop(spark, sf001).collect()
    done = [r for r in rows if r["equal_to_uninterrupted"] is not None]
    assert len(done) == 4 and all(r["equal_to_uninterrupted"] for r in done)
    assert sum(r["resumed"] for r in rows) == 2


def test_forest_tuning_chooses_exactly_one_setting(spark, sf001):
    rows = models.ml_forest_tuning(spark, sf001).collect()
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    best = max(r["mean_accuracy"] for r in rows)
    assert [r for r in rows if r["chosen"]][0]["mean_accuracy"] == best


def test_scoring_covers_every_customer_once(spark, odd):
    scored = models.casa_scoring(spark, odd)
    n = duck(odd).sql("SELECT count(DISTINCT customer_id) FROM account_features").fetchall()[0][0]
    rows = scored.collect()
    assert len(rows) == n == len({r["customer_id"] for r in rows})
    assert all(0.0 <= r["probability_1"] <= 1.0 and r["prediction"] in (0.0, 1.0) for r in rows)


@pytest.mark.parametrize("fn", [models.ml_decision_tree, models.ml_random_forest])
def test_held_out_predictions_beat_the_majority_class(spark, sf001, fn):
    rows = fn(spark, sf001).collect()
    ones = sum(r["label"] for r in rows)
    majority = max(ones, len(rows) - ones) / len(rows)
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert accuracy > majority


def test_predicted_class_follows_the_probability(spark, sf001):
    rows = models.ml_predict(spark, sf001).collect()
    assert rows and all((r["prediction"] == 1.0) == (r["probability_1"] > 0.5) for r in rows)


def test_model_comparison_beats_the_majority_class(spark, sf001):
    split = {r["customer_id"]: r["is_test"] for r in models.ml_split(spark, sf001).collect()}
    assembled = {r["customer_id"]: r["label"] for r in models.ml_assemble(spark, sf001).collect()}
    test_labels = [assembled[k] for k, is_test in split.items() if is_test]
    ones = sum(test_labels)
    majority = max(ones, len(test_labels) - ones) / len(test_labels)
    rows = models.casa_model_comparison(spark, sf001).collect()
    assert {r["model"] for r in rows} == {"decision_tree", "random_forest", "boosted_trees"}
    for r in rows:
        assert r["accuracy"] > majority and r["train_seconds"] > 0
        assert 0 <= r["f1_macro"] <= 1 and 0 <= r["f1_weighted"] <= 1
