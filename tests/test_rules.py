"""Rule labelling semantics on small frames built here (odd rows included)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowlabel.operators.rules import (application_order, apply_rules, check_rules, classify_default,
                                      classify_rule, rule_outputs)
from rowlabel.plans.labelling import label_each_scenario
from rowlabel.specs import NamedCondition, Operator, Rule

SCHEMA = "id long, x long, s string"
ROWS = [(1, 5, "a"), (2, None, "b"), (3, 50, None), (4, 0, "a"), (4, 0, "a")]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def labels(df):
    return sorted((r["id"], r["classification"]) for r in df.select("id", "classification").collect())


def test_default_replaces_existing_label(spark):
    df = spark.createDataFrame([(1, "old"), (2, None)], "id long, classification string")
    assert labels(classify_default(df)) == [(1, "Unclassified"), (2, "Unclassified")]


def test_single_rule_keeps_label_where_false_or_null(frame):
    out = classify_rule(frame, "x > 1", "big")
    assert labels(out) == [(1, "big"), (2, "Unclassified"), (3, "big"), (4, "Unclassified"), (4, "Unclassified")]


def test_lowest_priority_match_wins_and_ties_keep_declaration_order(frame):
    rules = [Rule("hi", "x > 1", "high", 10), Rule("lo", "x > 10", "low", 1),
             Rule("t1", "s = 'a'", "tie-first", 5), Rule("t2", "s = 'a'", "tie-second", 5)]
    out = apply_rules(frame, rules).frame
    # order applied: hi(10), t1(5), t2(5), lo(1); the last true one wins
    assert labels(out) == [(1, "tie-second"), (2, "Unclassified"), (3, "low"), (4, "tie-second"),
                           (4, "tie-second")]


def test_first_match_lets_highest_priority_win(frame):
    rules = [Rule("hi", "x > 1", "high", 10), Rule("lo", "x > 10", "low", 1),
             Rule("t1", "s = 'a'", "tie-first", 5), Rule("t2", "s = 'a'", "tie-second", 5)]
    out = apply_rules(frame, rules, resolution="first_match").frame
    assert labels(out) == [(1, "high"), (2, "Unclassified"), (3, "high"), (4, "tie-first"), (4, "tie-first")]


def test_rule_id_tie_break(frame):
    rules = [Rule("B", "x >= 0", "from B", 1), Rule("A", "x >= 0", "from A", 1)]
    assert labels(apply_rules(frame, rules, tie_break="rule_id").frame)[0] == (1, "from B")
    assert labels(apply_rules(frame, rules).frame)[0] == (1, "from A")


def test_missing_priority_is_zero_and_missing_label_is_default(frame):
    rules = [Rule("a", "x > 1", "big", None), Rule("b", "x > 40", None, -1)]
    assert labels(apply_rules(frame, rules).frame)[2] == (3, "Unclassified")


def test_invalid_rules_are_skipped_and_reported(frame):
    rules = [Rule("ok", "x > 1", "big"), Rule("missing_col", "nope > 1", "x"), Rule("empty", "  ", "x"),
             Rule("none", None, "x"), Rule("bad_sql", "x >>> 1", "x"), Rule("not_bool", "x + 1", "x"),
             Rule("aggregate", "count(*) > 1", "x")]
    out = apply_rules(frame, rules)
    assert sorted(out.skipped_ids) == ["aggregate", "bad_sql", "empty", "missing_col", "none", "not_bool"]
    assert labels(out.frame)[0] == (1, "big")
    with pytest.raises(ValueError):
        apply_rules(frame, rules, strict=True)


def test_refine_reads_label_of_earlier_rules(frame):
    rules = [Rule("first", "x > 1", "big", 2), Rule("second", "classification = 'big' AND s = 'a'", "big-a", 1)]
    out = apply_rules(frame, rules)
    assert out.reads_label == {"second"}
    assert labels(out.frame)[0] == (1, "big-a")
    assert labels(out.frame)[2] == (3, "big")


def test_operators_stand_in_for_a_missing_condition(frame):
    rules = [Rule("rng", None, "mid", operators=(Operator("range", "x", 1, 50),)),
             Rule("incl", None, "edge", operators=(Operator("count", "x", 50, 50, True),))]
    assert labels(apply_rules(frame, rules).frame) == [
        (1, "mid"), (2, "Unclassified"), (3, "edge"), (4, "Unclassified"), (4, "Unclassified")]


def test_named_conditions_and_collisions(frame):
    conds = [NamedCondition("is_big", "x > 1"), NamedCondition("broken", "nope = 1")]
    out = apply_rules(frame, [Rule("r", "is_big AND s = 'a'", "big-a")], conds)
    assert out.skipped_conditions and out.skipped_conditions[0][0] == "broken"
    assert "is_big" not in out.frame.columns
    assert labels(out.frame)[0] == (1, "big-a")
    with pytest.raises(ValueError):
        apply_rules(frame, [], [NamedCondition("x", "id > 1")], strict=True)


def test_window_rule_and_no_row_dropped(frame):
    out = apply_rules(frame, [Rule("w", "x < avg(x) OVER (PARTITION BY s)", "below")]).frame
    assert out.count() == len(ROWS)


def test_rule_outputs_lists_matching_rows(frame):
    traced = apply_rules(frame, [Rule("big", "x > 1", "big", output_columns=("id", "x")), Rule("other", "x = 0", "z")],
                         trace=True)
    outs = rule_outputs(traced)
    assert set(outs) == {"big"}
    assert sorted(tuple(r) for r in outs["big"].collect()) == [("big", 1, 5), ("big", 3, 50)]


def test_check_rules_marks_label_readers(frame):
    checks = {c.rule.rule_id: c for c in check_rules(frame, [Rule("a", "classification = 'x'", "y"),
                                                             Rule("b", "x > 1", "y")])}
    assert checks["a"].valid and checks["a"].reads_label
    assert checks["b"].valid and not checks["b"].reads_label


def test_application_order_rejects_unknown_resolution():
    with pytest.raises(ValueError):
        application_order([], resolution="middle")


# property: the flat CASE equals applying the rules one at a time

CONDS = ["x > 3", "x < 2", "x IS NULL", "s = 'a'", "s IS NULL", "x % 2 = 0", "x BETWEEN 2 AND 6"]


def brute_force(rows, rules, resolution):
    def holds(cond, x, s):
        return {"x > 3": x is not None and x > 3, "x < 2": x is not None and x < 2, "x IS NULL": x is None,
                "s = 'a'": s == "a", "s IS NULL": s is None, "x % 2 = 0": x is not None and x % 2 == 0,
                "x BETWEEN 2 AND 6": x is not None and 2 <= x <= 6}[cond]
    order = sorted(range(len(rules)), key=lambda i: (-(rules[i].priority or 0), i))
    if resolution == "first_match":
        order = list(reversed(order))
    out = []
    for rid, x, s in rows:
        label = "Unclassified"
        for i in order:
            if holds(rules[i].condition, x, s):
                label = rules[i].classification or "Unclassified"
        out.append((rid, label))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rules=st.lists(st.tuples(st.sampled_from(CONDS), st.one_of(st.none(), st.integers(-2, 2)),
                                st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))), min_size=1, max_size=6),
       resolution=st.sampled_from(["last_match", "first_match"]))
def test_flat_case_equals_one_rule_at_a_time(spark, rules, resolution):
    rows = [(i, x, s) for i, (x, s) in enumerate([(None, "a"), (1, None), (2, "a"), (3, "b"), (4, None),
                                                  (7, "a"), (6, "b")])]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = [Rule(f"r{i}", c, lab, p) for i, (c, p, lab) in enumerate(rules)]
    got = labels(apply_rules(df, spec, resolution=resolution).frame)
    assert got == brute_force(rows, spec, resolution)


def test_group_stats_equal_the_window_version(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import Window
    from rowlabel.operators.rollup import with_group_stats
    # a hot group, a NULL group and a singleton
    rows = [(i, "A", float(i)) for i in range(40)] + [(100, None, 5.0), (101, None, 7.0), (102, "B", 1.0)]
    df = spark.createDataFrame(rows, "id long, seg string, v double")
    got = with_group_stats(df, ["seg"], {"avg_v": F.avg("v")}).select("id", "avg_v")
    want = df.select("id", F.avg("v").over(Window.partitionBy("seg")).alias("avg_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("resolution", ["last_match", "first_match"])
def test_many_rules_across_case_chunks_equal_brute_force(spark, resolution):
    import random
    rnd = random.Random(7)
    rows = [(i, x, s) for i, (x, s) in enumerate([(None, "a"), (1, None), (2, "a"), (3, "b"), (4, None),
                                                  (7, "a"), (6, "b"), (0, "a")])]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = [Rule(f"r{i:02d}", rnd.choice(CONDS), rnd.choice([None, "A", "B", "C", "D"]), rnd.choice([None, 0, 1, 2]))
            for i in range(45)]
    got = labels(apply_rules(df, spec, resolution=resolution).frame)
    assert got == brute_force(rows, spec, resolution)


def test_scenario_that_cannot_be_labelled_raises(spark):
    twice = [NamedCondition("C1", "x > 1"), NamedCondition("C1", "x > 2")]
    good = ([Rule("R1", "x > 0", "Positive")], [])
    with pytest.raises(ValueError, match="unique"):
        label_each_scenario(spark.range(3).selectExpr("id AS customer_id", "id AS x"), {"good": good, "bad": (good[0], twice)})
