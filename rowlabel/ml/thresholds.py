"""The best cut-off of a single measure, searched over all of its values."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import running_totals


def best_thresholds(rows: DataFrame, measures: Sequence[str], is_positive: Column) -> DataFrame:
    """For each measure, the value t for which ``measure >= t`` best finds the positive rows.

    Every value that occurs is tried. The best one has the greatest F1 score, of equal ones the
    smallest value. Returns measure, threshold, matched, precision, recall and f1; a measure
    without values gives no row. Rows are counted per value first; the matches of a threshold
    are then the running total of the values from the top.
    """
    positives = rows.agg(F.count_if(is_positive)).first()[0]
    held = rows.select(is_positive.alias("positive"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("threshold")) for m in measures])))
    counted = held.where("threshold IS NOT NULL").groupBy("measure", "threshold").agg(F.count("*").alias("n"), F.count_if("positive").alias("of_them"))
    tried = running_totals(counted, [F.desc("threshold")], {"matched": F.col("n"), "hits": F.col("of_them")}, ["measure"])
    scores = tried.select(
        "measure", "threshold", "matched", (F.col("hits") / F.col("matched")).alias("precision"),
        (F.col("hits") / positives if positives else F.lit(0.0)).alias("recall"),
        (2 * F.col("hits") / (F.col("matched") + positives)).alias("f1"))
    best = F.max_by(F.struct(*scores.columns[1:]), F.struct("f1", -F.col("threshold")))
    return scores.groupBy("measure").agg(best.alias("best")).select("measure", "best.*")
