"""Tree classifiers on MLlib: settings, fitting, scoring, importances, nodes.

MLlib trains distributed: each tree level is one aggregation of per-feature
histograms over the partitions, so training scales with the data while only
split statistics reach the Spark driver. Continuous features are binned
(``maxBins``), so splits are approximate on large data.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .features import SEED

MODEL_NAMES = ("decision_tree", "random_forest", "boosted_trees")


@dataclass(frozen=True)
class TreeSettings:
    """Settings of the three compared models."""

    tree_depth: int = 5
    forest_trees: int = 100
    forest_depth: int = 10
    forest_min_leaf: int = 2
    boost_rounds: int = 100
    boost_step: float = 0.1
    boost_depth: int = 3
    boost_subsample: float = 0.8
    boost_feature_share: float = 0.8
    seed: int = SEED


def estimator(name: str, settings: TreeSettings = TreeSettings(), weight_col: str | None = "weight"):
    """The MLlib estimator for one model name."""
    s = settings
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=s.tree_depth, minInstancesPerNode=1, impurity="gini", seed=s.seed)
    if name == "random_forest":
        kw = {"weightCol": weight_col} if weight_col else {}
        return RandomForestClassifier(numTrees=s.forest_trees, maxDepth=s.forest_depth,
                                      minInstancesPerNode=s.forest_min_leaf, featureSubsetStrategy="sqrt",
                                      impurity="gini", seed=s.seed, **kw)
    if name == "boosted_trees":
        return GBTClassifier(maxIter=s.boost_rounds, stepSize=s.boost_step, maxDepth=s.boost_depth,
                             subsamplingRate=s.boost_subsample, featureSubsetStrategy=str(s.boost_feature_share),
                             lossType="logistic", seed=s.seed)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


@contextmanager
def spread_over_cores(train: DataFrame) -> Iterator[DataFrame]:
    """The training rows dealt evenly over all cores and kept there for the time of a block.

    Growing trees passes over the rows many times. They take little space, so their files
    are read as a few partitions, and each pass would keep only as many cores busy.
    """
    rows = train.repartition(train.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fit(name: str, train: DataFrame, settings: TreeSettings = TreeSettings()):
    """Fit one model; returns ``(model, seconds)``."""
    start = time.perf_counter()
    weight = ["weight"] if "weight" in train.columns else []
    with spread_over_cores(train.select("features", "label", *weight)) as rows:
        model = estimator(name, settings, *weight or [None]).fit(rows)
    # the copy drops the training summary, which holds the session and would be
    # shipped (and fail to serialise) with every scoring task
    return model.copy(), time.perf_counter() - start


def predictions(model, df: DataFrame, keep: Sequence[str] = ("customer_id", "label")) -> DataFrame:
    """Held-out predictions with ``probability_1`` (probability of class 1)."""
    out = model.transform(df)
    return out.select(*keep, "prediction", vector_to_array("probability")[1].alias("probability_1"))


def importances(spark: SparkSession, models: dict, features: Sequence[str]) -> DataFrame:
    """One row per model and feature: importance and rank within the model
    (1 = most important, ties by feature name)."""
    rows = [(name, f, float(m.featureImportances[i])) for name, m in models.items()
            for i, f in enumerate(features)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def node_table(spark: SparkSession, tree_model) -> DataFrame:
    """The nodes of a fitted tree, or of a forest's first: node_id, prediction, children (-1 in leaves), feature number and threshold.

    The model is saved to the shared folder and its nodes are read back.
    """
    path = fresh_path(spark, "tree_model")
    tree_model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    if "treeID" in nodes.columns:
        nodes = nodes.where(F.col("treeID") == 0).select("nodeData.*")
    return nodes.select(F.col("id").cast("int").alias("node_id"), "prediction",
                        F.col("leftChild").cast("int").alias("left"), F.col("rightChild").cast("int").alias("right"),
                        F.col("split.featureIndex").alias("fi"),
                        F.col("split.leftCategoriesOrThreshold").alias("thr"))


def tree_nodes(spark: SparkSession, tree_model, features: Sequence[str], max_depth: int = 2) -> DataFrame:
    """The top of a fitted tree as a table of nodes down to ``max_depth``.

    Node depth and parents come from joins on the child ids, one per level.
    """
    base = node_table(spark, tree_model)
    level = base.where(F.col("node_id") == 0).withColumn("depth", F.lit(0)).withColumn(
        "parent_id", F.lit(None).cast("int"))
    levels = [level]
    for d in range(1, max_depth + 1):
        kids = levels[-1].where(F.col("left") >= 0).select(
            F.explode(F.array(F.col("left"), F.col("right"))).alias("kid"), F.col("node_id").alias("parent_id"))
        level = base.join(kids, base["node_id"] == kids["kid"]).drop("kid").withColumn("depth", F.lit(d))
        levels.append(level.select(*levels[0].columns))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    feat = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("fi") + 1)
    is_leaf = F.col("left") < 0
    return out.select("node_id", F.col("depth").cast("int").alias("depth"), "parent_id",
                      F.when(is_leaf, F.lit(None).cast("string")).otherwise(feat).alias("feature"),
                      F.when(is_leaf, F.lit(None).cast("double")).otherwise(F.element_at("thr", 1)).alias("threshold"),
                      F.col("prediction").cast("double").alias("prediction"))
