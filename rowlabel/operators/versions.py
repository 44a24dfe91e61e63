"""Reduce a delivered feed to one current row per key: its latest version."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: str | Sequence[str] = "order_id",
                    version: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``version`` value.

    Rows equal in key and version must be copies, so the choice among them does
    not matter. The plan is a rank-1 window: Spark inserts a partial group
    limit before the shuffle, so each task keeps one row per key of its input
    and re-deliveries collapse before they are exchanged. Keys are order ids,
    which are not skewed: a key has as many rows as it has deliveries.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("__version_rank", F.row_number().over(w)).where(
        F.col("__version_rank") == 1).drop("__version_rank")
