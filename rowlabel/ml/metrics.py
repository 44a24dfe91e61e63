"""Classification metrics computed as Spark aggregations over (label, prediction).

Rows are reduced to per-cell counts in one aggregation (combined map-side);
every metric is then derived from that small grid.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy (share of rows with prediction == label) and rows."""
    return pairs.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("rows"))


def confusion(pairs: DataFrame, classes: Sequence, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) over the full class grid, zero cells included.

    One conditional count per cell in a single aggregation; ``stack`` then
    lays the cells out as rows, so no grid table or join is needed.
    """
    cells = [(a, b) for a in classes for b in classes]
    aggs = [F.count_if((F.col(label) == F.lit(a)) & (F.col(prediction) == F.lit(b))).alias(f"c{i}")
            for i, (a, b) in enumerate(cells)]
    lt = pairs.schema[label].dataType.simpleString()
    pt = pairs.schema[prediction].dataType.simpleString()
    stack = ", ".join(f"CAST({a!r} AS {lt}), CAST({b!r} AS {pt}), c{i}" for i, (a, b) in enumerate(cells))
    return pairs.agg(*aggs).select(F.expr(f"stack({len(cells)}, {stack}) AS (label, prediction, count)"))


def class_report(pairs: DataFrame, classes: Sequence, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted
    averages; a zero denominator gives 0. Rows: each class (as text),
    'macro avg', 'weighted avg'."""
    grid = confusion(pairs, classes, label, prediction)
    per = grid.groupBy().agg(*[
        agg for i, c in enumerate(classes) for agg in (
            F.sum(F.when((F.col("label") == F.lit(c)) & (F.col("prediction") == F.lit(c)), F.col("count"))
                  .otherwise(0)).alias(f"tp_{i}"),
            F.sum(F.when(F.col("prediction") == F.lit(c), F.col("count")).otherwise(0)).alias(f"pred_{i}"),
            F.sum(F.when(F.col("label") == F.lit(c), F.col("count")).otherwise(0)).alias(f"act_{i}"))])

    def ratio(a: str, b: str):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    cols = []
    for i, c in enumerate(classes):
        p, r = ratio(f"tp_{i}", f"pred_{i}"), ratio(f"tp_{i}", f"act_{i}")
        f1 = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        cols.append(F.struct(F.lit(str(c)).alias("row_name"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), F.col(f"act_{i}").cast("bigint").alias("support")))
    rows = per.select(F.explode(F.array(*cols)).alias("r")).select("r.*")
    total = F.sum("support")
    macro = rows.agg(F.lit("macro avg").alias("row_name"), F.avg("precision").alias("precision"),
                     F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = rows.agg(F.lit("weighted avg").alias("row_name"),
                        *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), total.cast("double")),
                                     F.lit(0.0)).alias(m) for m in ("precision", "recall", "f1")],
                        total.alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def summary_metrics(spark: SparkSession, pairs: DataFrame, classes: Sequence) -> dict[str, float]:
    """accuracy, precision_macro, recall_macro, f1_macro and f1_weighted as numbers
    (a handful of aggregates read into the Spark driver)."""
    acc = accuracy(pairs).first()["accuracy"]
    rep = {r["row_name"]: r for r in class_report(pairs, classes).collect()}
    return {"accuracy": float(acc or 0.0),
            "precision_macro": float(rep["macro avg"]["precision"]),
            "recall_macro": float(rep["macro avg"]["recall"]),
            "f1_macro": float(rep["macro avg"]["f1"]),
            "f1_weighted": float(rep["weighted avg"]["f1"])}
