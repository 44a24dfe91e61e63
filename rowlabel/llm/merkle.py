"""A hash tree over a table: one root for all rows, and a proof for each row.

Every group of rows (a language, say) is a tree of its own, and the roots of the
groups are the leaves of one last tree. Up to 8 neighbouring nodes make the node
above them. A tree is stored as aligned subtrees of 4,096 leaves; the roots of
these are the leaves of further subtrees, and so on up. So no task needs more
than one subtree.

Inside a subtree the nodes lie in van Emde Boas order: it is cut at half its
height, the upper part comes first, then the lower parts one behind the other,
each laid out in the same way. Nodes that are close in the tree are then close in
the table at every scale, whatever the size of a cache line or page.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowlabel.operators.ordering import running_totals
from rowlabel.session import materialize

FAN = 8
LEVELS = 5

_STEPS = "array<struct<left:string,right:string>>"
_STEPS_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def subtree_size(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0: the root) in a subtree's table."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FAN ** (depth - upper)
    return (subtree_size(upper) + index // width * subtree_size(levels - upper)
            + address(levels - upper, depth - upper, index % width))


def _levels(leaves: int) -> int:
    """Levels of the tree over so many leaves."""
    levels = 1
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def build_subtree(leaves: list[str], levels: int) -> np.ndarray:
    """All nodes over the leaves' hex digests, as a table of 32-byte rows."""
    nodes = np.zeros((subtree_size(levels), 32), np.uint8)
    text, run = "".join(leaves).encode(), 64 * FAN
    for depth in range(levels - 1, -1, -1):
        row = np.frombuffer(bytes.fromhex(text.decode()), np.uint8).reshape(-1, 32)
        nodes[address(levels, depth, np.arange(len(row)))] = row
        text = b"".join(sha256(text[i:i + run]).hexdigest().encode() for i in range(0, len(text), run))
    return nodes


def siblings(nodes: np.ndarray, levels: int, leaves: int) -> list[list[dict[str, str]]]:
    """For each leaf, from its own level up, the digests left and right of its
    path among the nodes that share a parent."""
    paths: list[list[dict[str, str]]] = [[] for _ in range(leaves)]
    count, width = leaves, 1
    for depth in range(levels - 1, 0, -1):
        row = nodes[address(levels, depth, np.arange(count))].tobytes().hex()
        steps = [{"left": row[i // FAN * FAN * 64:i * 64], "right": row[(i + 1) * 64:(i // FAN + 1) * FAN * 64]} for i in range(count)]
        for i, path in enumerate(paths):
            path.append(steps[i // width])
        count, width = -(-count // FAN), width * FAN
    return paths


def fold(leaf: str, path: list[dict[str, str]]) -> str:
    """The root that a leaf and the digests beside its path lead to."""
    for step in path:
        leaf = sha256((step["left"] + leaf + step["right"]).encode()).hexdigest()
    return leaf


def _store(most: int):
    """One subtree of a tree: its nodes, its root and the number of its leaves."""
    def run(members: pa.Table) -> pa.Table:
        members = members.sort_by("place")
        levels = min(most, _levels(members["leaves"][0].as_py()))
        nodes = build_subtree(members["digest"].to_pylist(), levels)
        return pa.table({"tree": members["tree"][:1], "block": members["block"][:1], "leaves": members["leaves"][:1],
                         "size": pa.array([len(members)]), "levels": pa.array([levels]),
                         "root": pa.array([nodes[0].tobytes().hex()]), "nodes": pa.array([nodes.tobytes()], pa.binary())})
    return run


def _unpack(block: pa.Table) -> tuple[list[list[dict[str, str]]], list[dict[str, str]]]:
    """The paths inside a stored subtree, and the one from its root upwards."""
    row = block.to_pylist()[0]
    nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
    return siblings(nodes, row["levels"], row["size"]), row["above"]


def _member_paths(blocks: DataFrame, width: int) -> DataFrame:
    """The path from each leaf of some subtrees to the root of everything."""
    def run(block: pa.Table) -> pa.Table:
        inside, above = _unpack(block)
        first = block["block"][0].as_py() * width
        return pa.table({"tree": pa.array(block["tree"].to_pylist() * len(inside), pa.string()),
                         "block": pa.array(range(first, first + len(inside)), pa.int64()),
                         "above": pa.array([path + above for path in inside], _STEPS_ARROW)})
    return blocks.groupBy("tree", "block").applyInArrow(run, f"tree string, block long, above {_STEPS}")


def _grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Subtrees over leaves (tree, place, digest, leaves), then over their roots, up to one for each tree."""
    stored, width = [], FAN ** (levels - 1)
    while True:
        grouped = nodes.withColumn("block", F.expr(f"place div {width}")).groupBy("tree", "block")
        blocks = grouped.applyInArrow(_store(levels), "tree string, block long, leaves long, size long, levels long, root string, nodes binary")
        stored.append(materialize(blocks, nodes.sparkSession, "hash-tree"))
        nodes = stored[-1].where(F.col("leaves") > width).select(
            "tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.ceil(F.col("leaves") / width).alias("leaves"))
        if nodes.isEmpty():
            return stored


def _with_paths(stored: list[DataFrame], above: DataFrame, width: int) -> DataFrame:
    """The lowest subtrees with the path from each one's root upwards.

    ``above`` holds the path of every tree's root.
    """
    higher = None
    for blocks in reversed(stored):
        placed = blocks.where(F.col("leaves") <= width).join(above, "tree")
        if higher is not None:
            placed = placed.unionByName(blocks.where(F.col("leaves") > width).join(higher, ["tree", "block"]))
        higher = _member_paths(placed, width)
    return placed


def _proven(members: pa.Table, block: pa.Table) -> pa.Table:
    """Fold each row's presented leaf along its path."""
    members = members.sort_by("place")
    inside, above = _unpack(block)
    proofs, roots = [], []
    for leaf, path in zip(members["presented"].to_pylist(), inside):
        path = path + above
        proofs.append(sha256("".join(step["left"] + step["right"] for step in path).encode()).hexdigest())
        roots.append(fold(leaf, path))
    return members.select(["tree", "id", "digest"]).append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(roots))


def record_digest(*columns: Column) -> Column:
    """Hash of some columns of a row: each as its size in bytes, a colon and the
    value, or as ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def hash_tree(rows: DataFrame, group: str, key: str, digest: Column, presented: Column | None = None,
              levels: int = LEVELS) -> DataFrame:
    """Hash a table into one root, and check every row against it.

    ``digest`` is the hash of a row as recorded, ``presented`` that of the copy
    to be checked (by default the same). In each ``group`` the rows ascend by the
    whole number ``key``. A stored subtree has ``levels`` levels. Returns one row for each: the group, the key, leaf,
    subroot (of its group), root, proof_sha256 (hash of the digests beside the
    row's path), folded_root (what the presented copy leads to) and verified.

    Groups ascend bytewise; rows whose group is null are the first one. Null keys
    come first in their group. Rows that repeat a key ascend by their hash. An
    empty table gives no rows.
    """
    spark = rows.sparkSession
    # "=" keeps the order of the names and sets null apart from them
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(key).cast("long").alias("id"), digest.alias("digest"),
                                     (digest if presented is None else presented).alias("presented")), spark, "hash-leaves")
    if leaves.isEmpty():
        return spark.createDataFrame([], f"{group} string, {key} long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string, verified boolean")
    counts = leaves.groupBy("tree").agg(F.count("*").alias("leaves"))
    placed = running_totals(leaves, ["id", "digest", "presented"], {"place": F.lit(1)}, ["tree"]).join(counts, "tree")
    placed = materialize(placed.withColumn("place", F.col("place") - 1), spark, "hash-leaves")
    stored, width = _grow(placed.select("tree", "place", "digest", "leaves"), levels), FAN ** (levels - 1)

    subroots = stored[0].where(F.col("leaves") <= width)
    for blocks in stored[1:]:
        subroots = subroots.union(blocks.where(F.col("leaves") <= width))
    subroots = materialize(subroots.select(F.col("tree").alias("name"), F.col("root").alias("digest")), spark, "hash-roots")
    top = running_totals(subroots, ["name"], {"place": F.lit(1)}).withColumn("place", F.col("place") - 1)
    top = materialize(top.select("name", "digest", "place", F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("leaves")), spark, "hash-roots")
    over = _grow(top.select("tree", "place", "digest", "leaves"), levels)
    root = over[-1].first()["root"]
    start = spark.range(1).select(F.lit("").alias("tree"), F.array().cast(_STEPS).alias("above"))
    paths = _member_paths(_with_paths(over, start, width), width)
    above = materialize(top.join(paths.select(F.col("block").alias("place"), "above"), "place")
                        .select(F.col("name").alias("tree"), "above"), spark, "hash-roots")

    blocks = _with_paths(stored, above, width)
    members = placed.withColumn("block", F.expr(f"place div {width}"))
    proven = members.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _proven, "tree string, id long, digest string, proof_sha256 string, folded_root string")
    return proven.join(subroots.toDF("tree", "subroot"), "tree").select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(group), F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot",
        F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
