"""Session helpers: a local session for tools and tests, and the shared folder.

Jobs that must write intermediate or final data take their location from the
session: the shared folder named by ``spark.checkpoint.dir``. A cluster sets
that to storage every executor can reach; only when it is unset (a laptop or a
test) does :func:`shared_root` create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "rowlabel") -> SparkSession:
    """Build (or reuse) a local session tuned for small data.

    Adaptive execution stays on so joins can switch to broadcast at run time
    and skewed partitions are split; the UI server stays off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    when neither is set, a local session gets a private folder, registered as the
    checkpoint directory; on a cluster that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rowlabel-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_root(spark)}/rowlabel/{label}/{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession, label: str, *partition_by: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    With ``partition_by``, each value of these columns has a folder of its own.

    This cuts the lineage: later actions start from the written files instead
    of recomputing (or, after an executor loss, re-running) the whole plan.
    """
    path = fresh_path(spark, label)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
