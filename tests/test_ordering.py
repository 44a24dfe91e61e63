"""Running totals over sorted tables."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowlabel.operators.ordering import join_as_of, running_totals


@pytest.mark.parametrize("within", [[], ["g"]])
def test_running_totals_equal_a_plain_loop(spark, within):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.choice([None, *range(5)])) for i in range(500)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "g string, at long, x long").repartition(5)
    sums, places, expected = defaultdict(int), defaultdict(int), set()
    for g, at, x in sorted(rows, key=lambda r: r[1]):
        key = g if within else 0
        sums[key] += x or 0
        places[key] += 1
        expected.add((g, at, x, sums[key], places[key]))
    found = running_totals(frame, ["at"], {"total": F.col("x"), "place": F.lit(1)}, within)
    assert found.columns == ["g", "at", "x", "total", "place"]
    assert {tuple(r) for r in found.collect()} == expected


def test_running_totals_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "g string, at long")
    assert running_totals(frame, ["at"], {"n": F.lit(1)}).count() == 0


def test_join_as_of_equals_a_plain_loop(spark):
    """Ties, repeated rows, keys without a match, null keys and null values."""
    rng = random.Random(8)
    changes = [(rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([None, *range(40)]), i // 2, rng.choice(["x", "y", None])) for i in range(300)]
    changes += changes[:20]
    asked = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.randrange(45)) for i in range(400)]
    left = spark.createDataFrame(asked, "id long, k long, at long").repartition(6)
    right = spark.createDataFrame(changes, "k long, since long, n long, state string").repartition(6)
    found = join_as_of(left, right, "k", "at", "since", ["n", "state"])
    assert found.columns == ["id", "k", "at", "latest"]
    expected = {}
    for i, k, at in asked:
        fits = [c for c in changes if c[0] is not None and c[0] == k and c[1] is not None and c[1] <= at]
        expected[i] = max(fits, key=lambda c: (c[1], c[2], c[3] is not None, c[3] or ""), default=None)
    assert {r["id"]: r["latest"] and tuple(r["latest"]) for r in found.collect()} == expected


def test_totals_before_a_row_leave_out_those_that_tie_with_it(spark):
    """Groups that span partitions, ties, null groups, null times and null values."""
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(60)]), rng.choice([None, -2, 1, 3])) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, g string, at long, x long").repartition(5)
    found = running_totals(frame, ["at"], {"total": F.col("x"), "place": F.lit(1)}, ["g"], before=True)
    assert found.columns == ["id", "g", "at", "x", "total", "place", "before_total", "before_place"]
    earlier = {i: [r for r in rows if r[1] == g and (-1 if r[2] is None else r[2]) < (-1 if at is None else at)] for i, g, at, _ in rows}
    expected = {i: (sum(r[3] or 0 for r in before), len(before)) for i, before in earlier.items()}
    assert {r["id"]: (r["before_total"], r["before_place"]) for r in found.collect()} == expected


def test_join_as_of_with_the_table_itself_equals_a_join_with_its_copy(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(50)])) for i in range(400)]
    frame = spark.createDataFrame(rows, "id long, k long, at long").repartition(6)
    earlier = F.col("at") - 7
    itself = join_as_of(frame, ["at", "id"], "k", earlier, "at", ["id"])
    copy = join_as_of(frame, frame.select("k", "at", "id"), "k", earlier, "at", ["id"])
    assert itself.columns == ["id", "k", "at", "latest"]
    found = {r["id"]: r["latest"] and (r["latest"]["at"], r["latest"]["id"]) for r in itself.collect()}
    assert len(found) == 400 and any(found.values())
    assert found == {r["id"]: r["latest"] and (r["latest"]["at"], r["latest"]["id"]) for r in copy.collect()}


def test_a_row_needs_no_join_to_get_its_totals_or_latest_row(spark):
    frame = spark.createDataFrame([(i % 3, i) for i in range(50)], "k long, at long")
    for found in (running_totals(frame, ["at"], {"n": F.lit(1)}, ["k"]), join_as_of(frame, frame, "k", "at", "at")):
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
