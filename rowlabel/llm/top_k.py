"""Exact nearest vectors by inner product, with a KD-tree for each shard.

Vectors are dealt into shards at random. A shard's tree splits at medians and
keeps a tight box around each node; no vector in a box can score more than the
box's best corner. Nodes are visited best bound first, until the bound falls
below the k-th score found. Queries travel in blocks: each block first searches
one shard, and the k-th scores it finds there prune the search of all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowlabel.session import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 512
LEAF_ROWS = 256
_EXACT = 2.0 ** 53


class KdTree:
    """Boxes and row ranges of a tree over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.low, self.high, self.span, self.children = [], [], [], []
        self._grow(vectors, 0, len(vectors))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, vectors: np.ndarray, i: int, j: int) -> int:
        node, held = len(self.span), vectors[self.order[i:j]]
        self.low.append(held.min(axis=0))
        self.high.append(held.max(axis=0))
        self.span.append((i, j))
        self.children.append(())
        width = self.high[node] - self.low[node]
        if j - i > LEAF_ROWS and width.any():
            axis, half = int(width.argmax()), (j - i) // 2
            self.order[i:j] = self.order[i:j][np.argpartition(held[:, axis], half)]
            self.children[node] = (self._grow(vectors, i, i + half), self._grow(vectors, i + half, j))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that no vector in the node exceeds."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def _search(tree: KdTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, k: int, least):
    """The k best (score, id) of one shard, none with a score under ``least``."""
    scores, found = np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
    ahead = [(-bounds[0], 0)]
    while ahead:
        bound, node = heapq.heappop(ahead)
        if -bound < least:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(ahead, (-bounds[child], child))
            continue
        i, j = tree.span[node]
        new = vectors[i:j] @ query
        keep = (new >= least) & (ids[i:j] != own)
        scores, found = np.concatenate((scores, new[keep])), np.concatenate((found, ids[i:j][keep]))
        if len(scores) > k:
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
        if len(scores) == k:
            least = max(least, scores.min())
    return scores, found


def _numbers(held: bytes, size: int) -> np.ndarray:
    return np.frombuffer(held, np.int64).reshape(-1, size)


def _searched(k: int):
    """Search the pairs of a query block and a shard that the rows hold."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                vectors, queries = _numbers(row["vectors"], size), _numbers(row["queries"], size)
                reach = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0)) * size
                kind = np.float64 if reach < _EXACT else object
                vectors, queries = vectors.astype(kind), queries.astype(kind)
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                least = np.frombuffer(row["least"], np.float64) if row["least"] else np.full(len(own), -np.inf)
                tree = KdTree(vectors)
                vectors, ids, bounds = vectors[tree.order], ids[tree.order], tree.bounds(queries)
                out, kth = [], np.full(len(own), -np.inf)
                for q in range(len(own)):
                    scores, found = _search(tree, vectors, ids, queries[q], own[q], bounds[q], k, least[q])
                    if len(scores) >= k:
                        kth[q] = np.nextafter(float(scores.min()), -np.inf) if kind is object else scores.min()
                    out += [{"query_id": int(own[q]), "vec_id": int(i), "score": min(max(int(s), -2 ** 63), 2 ** 63 - 1)}
                            for s, i in zip(scores, found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["size"]], pa.int32()), pa.array([row["block"]], pa.int64()), pa.array([row["shard"]], pa.int64()),
                     pa.array([kth.tobytes()], pa.binary()),
                     pa.array([out], pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])))],
                    ["size", "block", "shard", "least", "found"])
    return run


def _packed(rows: DataFrame, per_pack: int, pack: str, ids: str, vectors: str) -> DataFrame:
    """Vectors of one length packed into rows of about ``per_pack`` each."""
    counts = rows.groupBy("size").agg(F.ceil(F.count("*") / per_pack).alias("packs"))
    def run(key, table):
        values = table["vector"].combine_chunks()
        return pa.table({"size": [key[0].as_py()], pack: [key[1].as_py()], "packs": [table["packs"][0].as_py()],
                         ids: [table["vec_id"].to_numpy().astype(np.int64).tobytes()],
                         vectors: [values.flatten().to_numpy().astype(np.int64).tobytes()]},
                        pa.schema([("size", pa.int32()), (pack, pa.int64()), ("packs", pa.int64()), (ids, pa.binary()), (vectors, pa.binary())]))
    return (rows.join(counts, "size").withColumn(pack, F.pmod(F.xxhash64("vec_id"), "packs")).groupBy("size", pack)
            .applyInArrow(run, f"size int, {pack} long, packs long, {ids} binary, {vectors} binary"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the greatest inner product for every query.

    Both frames have vec_id and vector (array of long). Returns query_id, rank
    (from 1), vec_id and score, all candidates if there are fewer than k. Equal
    scores go to the smaller vec_id. A vector never meets its own id, nor vectors
    of another length. Null ids and null or empty vectors take no part, repeated
    rows count once, and scores beyond the range of long are held at its ends.
    """
    spark = vectors.sparkSession
    sized = lambda frame: (frame.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL AND size(vector) > 0")
                           .dropDuplicates(["vec_id"]).withColumn("size", F.size("vector")))
    shards = materialize(_packed(sized(vectors), SHARD_ROWS, "shard", "ids", "vectors"), spark, "top-k")
    blocks = materialize(_packed(sized(queries), BLOCK_ROWS, "block", "query_ids", "queries").drop("packs"), spark, "top-k")
    counts = shards.select("size", "packs").distinct()
    kinds = "size int, block long, shard long, least binary, found array<struct<query_id:bigint,vec_id:bigint,score:bigint>>"
    home = blocks.join(counts, "size").withColumn("shard", F.pmod("block", "packs")).drop("packs")
    first = materialize(home.withColumn("least", F.lit(None).cast("binary")).join(shards, ["size", "shard"])
                        .mapInArrow(_searched(k), kinds), spark, "top-k")
    others = (blocks.join(first.select("size", "block", "least", F.col("shard").alias("home")), ["size", "block"]).join(counts, "size")
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("packs") - 1))).where("shard != home").drop("packs"))
    rest = others.repartition("size", "block", "shard").join(shards, ["size", "shard"]).mapInArrow(_searched(k), kinds)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.union(rest).select(F.inline("found")).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
