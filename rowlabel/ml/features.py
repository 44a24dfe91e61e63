"""Feature preparation for tree classifiers: cleaning, a seeded split,
drop-first one-hot flags, class weights and assembly into vectors."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_held_out

NUMERIC_FEATURES = ("account_age_months", "transaction_frequency", "average_balance", "product_holdings",
                    "interaction_score")
CATEGORICAL = "customer_segment"
LABEL = "high_casa_customer"
KEY = "customer_id"
SEED = 42


def training_set(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Exact duplicate rows removed, rows with any NULL numeric feature dropped."""
    return df.dropDuplicates().dropna(subset=list(numeric))


def with_split(df: DataFrame, key: str = KEY, seed: int = SEED, test_percent: int = 30) -> DataFrame:
    """Add ``is_test``: a seeded, unstratified ~30% of keys, independent of
    partitioning and row order (see :func:`rowlabel.functions.is_held_out`)."""
    return df.withColumn("is_test", is_held_out(key, seed, test_percent))


@dataclass(frozen=True)
class OneHot:
    """Drop-first 0/1 flags for a categorical column, fitted on training rows.

    ``categories`` are the sorted distinct non-NULL training values; the first
    gets no flag. NULL and unseen values give all zeros.
    """

    column: str
    categories: tuple[str, ...]

    @property
    def flag_columns(self) -> list[str]:
        return [f"{self.column}_{v}" for v in self.categories[1:]]

    def transform(self, df: DataFrame, drop: bool = True) -> DataFrame:
        flags = {f"{self.column}_{v}": F.col(self.column).eqNullSafe(F.lit(v)).cast("int")
                 for v in self.categories[1:]}
        out = df.withColumns(flags)
        return out.drop(self.column) if drop else out


def fit_one_hot(train: DataFrame, column: str = CATEGORICAL) -> OneHot:
    """Collect the sorted distinct values of a categorical column.

    The values become the feature list, one flag for each.
    """
    distinct = train.where(F.col(column).isNotNull()).select(column).distinct()
    values = [r[0] for r in distinct.orderBy(column).collect()]
    return OneHot(column, tuple(values))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label value: rows and weight ``n / (classes x rows)``, so every
    class carries the same total weight. One row per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # the counts frame has one row per class, so a whole-frame window is tiny
    whole = Window.partitionBy()
    n, k = F.sum("rows").over(whole), F.count(F.lit(1)).over(whole)
    return counts.select(label, "rows", (n / (k * F.col("rows"))).cast("double").alias("weight"))


def with_class_weights(train: DataFrame, label: str = LABEL, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (the weight table has one row per class)."""
    w = class_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(w, label, "left")


@dataclass(frozen=True)
class Prepared:
    """The cleaned, split and encoded training set, with feature names in order."""

    frame: DataFrame
    features: tuple[str, ...]
    encoder: OneHot


def prepare(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: str = CATEGORICAL,
            label: str = LABEL, key: str = KEY, seed: int = SEED) -> Prepared:
    """Clean, split, fit the encoder on train rows, encode, and assemble
    ``features`` (vector) and ``label`` (double); keeps ``key`` and ``is_test``."""
    split = with_split(training_set(df, numeric), key, seed)
    encoder = fit_one_hot(split.where(~F.col("is_test")), categorical)
    names = tuple(numeric) + tuple(encoder.flag_columns)
    encoded = encoder.transform(split).withColumn("label", F.col(label).cast("double"))
    for c in numeric:
        encoded = encoded.withColumn(c, F.col(c).cast("double"))
    assembled = VectorAssembler(inputCols=list(names), outputCol="features").transform(encoded)
    return Prepared(assembled.select(key, "is_test", *names, "features", "label", F.col(label)), names, encoder)


def score_frame(df: DataFrame, encoder: OneHot, numeric: Sequence[str] = NUMERIC_FEATURES,
                key: str = KEY) -> DataFrame:
    """Every distinct key with features ready for scoring; NULL numbers become 0."""
    base = df.dropDuplicates([key])
    filled = encoder.transform(base).select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                   for c in numeric], *encoder.flag_columns)
    names = list(numeric) + encoder.flag_columns
    return VectorAssembler(inputCols=names, outputCol="features").transform(filled)
