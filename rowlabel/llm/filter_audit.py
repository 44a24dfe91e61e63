"""How quality filters overlap: what each one removes in every possible order.

Each filter has a table of the ids that fail it. Semi- and anti-joins with these
tables part the rows into those that fail and those that pass, one filter after
another. Rows that failed the same filters end up together, and their counts give
the survivors and losses of every prefix of every order; an order is never run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowlabel.session import materialize

_SPACE = "[\\x20\\x09-\\x0D]+"


def text_checks(text: Column) -> dict[str, Column]:
    """Conditions that poor texts meet: too few words, too repetitive, too many
    capitals, marks of code or tables."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failing_ids(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Number the documents and list those that fail each filter.

    Returns the rows (row_id, doc_id, part) and a table of row_id for each of the
    filters A to D (see :func:`text_checks`) and E, which a document fails if one
    with a smaller doc_id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    checks = text_checks(text)
    failed = F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
                                   F.coalesce("source", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
                                   failed.alias("failed")), spark, "audit-rows")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    firsts = materialize(firsts, spark, "audit-texts")  # written, so that the join can split a text that many rows share
    copies = rows.join(firsts, "digest").where("doc_id > first").select(F.lit("E").alias("filter"), "row_id")
    failing = materialize(rows.select(F.explode("failed").alias("filter"), "row_id").union(copies), spark, "audit-failing", "filter")
    return rows.select("row_id", "doc_id", "part"), {name: failing.where(F.col("filter") == name).select("row_id") for name in (*checks, "E")}


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds good and toxic, 1 for rows whose doc_id has that label, else 0."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Counts for every order of the filters, step by step and part by part.

    ``rows`` has row_id, part, good and toxic (0 or 1), ``failing`` a table of row_id for each filter,
    whose names are single letters. Ids that repeat in such a table count once. Returns a row for each part,
    filter_order and step (from 1), with the counts
    kept (after this step), removed (here), redundant (failing, but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed here), and shapley (removed by this filter, summed over all orders).

    An empty table gives no rows; a filter that nothing fails has counts of 0.
    """
    spark, names = rows.sparkSession, list(failing)
    state = rows.select("row_id", "part", "good", "toxic", F.lit(0).alias("fails"))
    for i, name in enumerate(names):
        removed = state.join(failing[name], "row_id", "left_semi").withColumn("fails", F.col("fails") + (1 << i))
        state = materialize(removed.union(state.join(failing[name], "row_id", "left_anti")), spark, "audit-state")
    cells = state.groupBy("part", "fails").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    steps = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
             for order in permutations(range(len(names))) for step in range(len(names))]
    prefixes = sorted({(before, own) for _, _, before, own in steps})
    prefix = F.explode(F.array(*[F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in prefixes]))
    at = cells.select("*", prefix.alias("at")).select("*", "at.before", "at.own")
    fails, before, own = F.col("fails"), F.col("before"), F.col("own")
    failing_own, alive = fails.bitwiseAND(own) > 0, fails.bitwiseAND(before) == 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    counts = at.groupBy("part", "before", "own").agg(
        total("n", alive & ~failing_own).alias("kept"), total("n", alive & failing_own).alias("removed"),
        total("n", failing_own & ~alive).alias("redundant"), total("n", fails == own).alias("unique_fails"),
        total("good", alive & failing_own).alias("good_lost"), total("toxic", alive & failing_own).alias("toxic_lost"))
    earlier = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names))]), earlier + 1)
    shapley = counts.groupBy("part", "own").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    order = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return counts.join(shapley, ["part", "own"]).join(order, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
