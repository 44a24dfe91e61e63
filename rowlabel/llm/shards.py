"""Shuffle a table of any size into shards of equal row counts, in two passes.

The first pass scatters the records over buckets by a seeded hash, so many that
each fits in memory. The second shuffles every bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and lays the buckets one behind the other; each shard is
an equal stretch of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(records: DataFrame, shards: int, key: str, size: Column, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Give every record a shard (from 0) and a slot in it (from 0, gapless).

    ``key`` names the column that tells records apart, ``size`` their bytes.
    Returns record (a struct of all columns), shard and slot. Shards differ by
    one record at most. The same records, seed and sizes give the same buckets.

    Records with a null key are scattered by their hash as a whole. Rows that
    repeat a key share a bucket; an empty table gives no rows.
    """
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    place = F.when(F.col(key).isNull(), F.xxhash64(*records.columns, F.lit(seed))).otherwise(F.xxhash64(key, F.lit(seed)))
    placed = records.select(F.pmod(place, F.lit(buckets)).alias("bucket"), F.struct(*[records[c] for c in records.columns]).alias("record"))
    ends = F.sum("n").over(Window.orderBy("bucket"))
    counts = placed.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", (ends - F.col("n")).alias("before"))
    rows = records.count()
    shuffled = (placed.repartition(int(buckets), "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("held"))
                .select("bucket", F.posexplode(F.shuffle("held", F.lit(seed))).alias("at", "record")))
    # one row of 16 bytes stands for a bucket of many megabytes, so the counts fit in memory
    ordered = shuffled.join(F.broadcast(counts), "bucket").select("record", (F.col("before") + F.col("at")).alias("at"))
    shard = F.expr(f"at * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {max(rows, 1)} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("record", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled records as Parquet, one folder for each shard."""
    sharded.select("record.*", F.col("shard"), F.col("slot")).write.partitionBy("shard").parquet(path)
