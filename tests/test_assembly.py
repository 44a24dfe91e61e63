"""Joins, projections and filters on small frames built here."""

import pytest
from pyspark.sql import functions as F

from rowlabel.operators.filters import filter_equality, predicate_regex, predicate_sql
from rowlabel.operators.joins import band_lookup, join_chain, join_on_sql, left_join_split, normalise_how
from rowlabel.operators.select import select_alias, select_output_columns, select_positional
from rowlabel.specs import EtlJobSpec


@pytest.fixture(scope="module")
def bands(spark):
    rows = [(0, "neg", None, 0.0), (1, "low", 0.0, 10.0), (2, "mid", 10.0, 100.0), (3, "top", 100.0, None)]
    return spark.createDataFrame(rows, "band_id int, band_name string, lower_bound double, upper_bound double")


@pytest.fixture(scope="module")
def values(spark):
    rows = [(i, v) for i, v in enumerate([-5.0, 0.0, 9.99, 10.0, 99.0, 100.0, 1e9, None, -1e9])]
    return spark.createDataFrame(rows, "id long, amount double")


def brute_bands(values_rows, band_rows):
    out = []
    for i, v in values_rows:
        if v is None:
            continue
        for b, name, lo, hi in band_rows:
            if (lo is None or lo <= v) and (hi is None or v < hi):
                out.append((i, name))
    return sorted(out)


@pytest.mark.parametrize("buckets", [1_000, 2])
def test_band_lookup_agrees_with_brute_force(spark, bands, values, buckets):
    got = band_lookup(values, bands, "amount", buckets=buckets)
    rows = sorted((r["id"], r["band_name"]) for r in got.collect())
    assert rows == brute_bands([tuple(r) for r in values.collect()], [tuple(r) for r in bands.collect()])


def test_join_chain_checks_its_inputs(spark, bands):
    with pytest.raises(ValueError):
        join_chain([bands], ["a"], [])
    with pytest.raises(ValueError):
        join_chain([bands, bands], ["a", "a"], [[("a.band_id", "==", "a.band_id")]])
    with pytest.raises(ValueError):
        join_chain([bands, bands], ["a", "b"], [[("a.band_id", "~", "b.band_id")]])
    with pytest.raises(ValueError):
        join_chain([bands, bands], ["a", "b"], [[]], "inner")
    assert join_chain([bands, bands], ["a", "b"], [[]], "cross").count() == 16


def test_join_type_spellings():
    assert normalise_how("left_outer") == normalise_how("leftouter") == normalise_how("LEFT") == "left"
    with pytest.raises(ValueError):
        normalise_how("sideways")


def test_theta_join_ignores_null_bounds(spark, bands):
    j = join_chain([bands, bands], ["a", "b"], [[("a.upper_bound", "<=", "b.lower_bound")]])
    pairs = sorted((r[0], r[1]) for r in j.select("a.band_id", "b.band_id").collect())
    assert pairs == [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]


def test_one_sided_on_condition_keeps_left_rows(spark):
    c = spark.createDataFrame([(1, "active"), (2, "closed"), (3, None)], "id long, status string").alias("c")
    o = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "cid long, oid long").alias("o")
    out = join_on_sql(c, o, ["c.id = o.cid", "c.status = 'active'"], "left")
    assert sorted((r[0], r[1]) for r in out.select("c.id", "o.oid").collect()) == [
        (1, 10), (1, 11), (2, None), (3, None)]


def test_projections(spark):
    df = spark.createDataFrame([(1, "a", 2)], "a long, b string, c long")
    assert select_alias(df, {"c": "z", "a": "y"}).columns == ["z", "y"]
    assert select_positional(df, ["b", "a"], ["q", "r"]).columns == ["q", "r"]
    with pytest.raises(ValueError):
        select_positional(df, ["a", "b"], ["x"])
    with pytest.raises(ValueError):
        select_alias(df, {"nope": "x"})
    with pytest.raises(ValueError):
        select_output_columns(df, ["a", "missing"])


def test_filters_type_values_and_never_match_null(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 1)], "id long, s int").selectExpr(
        "id", "s", "date'2024-11-11' AS d")
    assert filter_equality(df, {"d": "2024-11-11", "s": 1}).count() == 2
    with pytest.raises(ValueError):
        filter_equality(df, {"nope": 1})
    with pytest.raises(Exception):
        predicate_sql(df, "nope > 1")
    text = spark.createDataFrame([("a refund",), (None,), ("Returned",), ("returned",)], "t string")
    assert predicate_regex(text, "t", "refund|return(ed)?").count() == 2


def test_etl_spec_shapes():
    spec = EtlJobSpec.from_dict({"tables": ["s", "n"], "table_alias": ["a", "b"],
                                 "filter_conditions": [{"d": "x"}], "join_conditions": [["a.id", "==", "b.id"]],
                                 "join_type": ["inner", "left"], "selected_columns": ["a.id"],
                                 "columns_alias": ["id"]})
    assert spec.aliases == ("a", "b")
    assert spec.join_conditions == ((("a.id", "==", "b.id"),),)
    assert spec.join_types == ("left",)
    assert spec.filters == ({"d": "x"}, {})


def test_left_join_split_equals_plain_left_join(spark):
    # a hot key (7) holding most right rows, a left key with no match, a NULL key and duplicates
    left = spark.createDataFrame([(7, "active"), (8, "active"), (9, "closed"), (None, "active"), (7, "active")],
                                 "id long, status string")
    right = spark.createDataFrame([(7, i) for i in range(50)] + [(9, 100), (None, 101)], "cid long, oid long")
    conds = ["c.id = o.cid", "c.status = 'active'"]
    cols = [("c.id", "id"), ("c.status", "status"), ("o.oid", "oid")]
    split = left_join_split(left, right, "c", "o", conds, ["cid"], cols)
    plain = join_on_sql(left.alias("c"), right.alias("o"), conds, "left").select(*[F.col(s).alias(d) for s, d in cols])

    def key(row):
        return tuple((v is None, v if v is not None else 0 if i != 1 else "") for i, v in enumerate(row))

    assert sorted(map(tuple, split.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)
    assert split.count() == 2 * 50 + 3


def test_age_groups_change_at_18_and_65(spark, tmp_path):
    ages = {"a": 17, "b": 18, "c": 64, "d": 65, "e": None}
    df = spark.createDataFrame([(k, None, None, v, 0) for k, v in ages.items()],
                               "customer_id string, name string, email string, age long, total_purchases long")
    from rowlabel.plans.etl import CustomerAgeGroupJob, age_group_transform
    out = age_group_transform(df)
    assert out.columns == ["customer_id", "name", "email", "age_group", "total_purchases"]
    groups = {r["customer_id"]: r["age_group"] for r in out.collect()}
    assert groups["a"] != groups["b"] == groups["c"] != groups["d"] and groups["e"] is None
    df.write.parquet(str(tmp_path / "people.parquet"))
    written = CustomerAgeGroupJob(spark, str(tmp_path / "people.parquet"), str(tmp_path / "groups")).run()
    assert {r["customer_id"]: r["age_group"] for r in written.collect()} == groups


def test_one_table_joined_twice_through_the_first_alias(spark):
    trips = spark.createDataFrame([(10, 1, 2), (11, 2, 2), (12, 3, 9)], "trip long, origin long, target long")
    ports = spark.createDataFrame([(1, "north"), (2, "south"), (3, "east")], "port long, region string")
    chain = join_chain([trips, ports, ports], ["t", "from", "to"],
                       [[("t.origin", "==", "from.port")], [("t.target", "==", "to.port")]], how=["inner", "left"])
    out = select_alias(chain, [("t.trip", "trip"), ("from.region", "start"), ("to.region", "finish")])
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [(10, "north", "south"), (11, "south", "south"), (12, "east", None)]


def test_band_bounds_far_outside_the_values(spark):
    values = spark.createDataFrame([(0.5,), (1.0,)], "v double")
    bands = spark.createDataFrame([(None, 1.0, "low"), (1.0, 1e15, "high"), (1e15, None, "top")], "lower_bound double, upper_bound double, name string")
    found = band_lookup(values, bands, "v")
    assert sorted(map(tuple, found.collect())) == [(0.5, "low"), (1.0, "high")]
    assert band_lookup(values.limit(0), bands, "v").columns == ["v", "name"]


def test_many_bands(spark):
    bands = spark.range(20_000).selectExpr("id AS band", "CAST(id AS DOUBLE) AS lower_bound", "CAST(id + 1 AS DOUBLE) AS upper_bound")
    found = band_lookup(spark.range(0, 20_000, 7).selectExpr("id + 0.5D AS v"), bands, "v")
    assert found.columns == ["v", "band"]
    assert found.where("floor(v) = band").count() == found.count() == 2858
