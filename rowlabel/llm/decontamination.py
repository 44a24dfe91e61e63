"""Find benchmark passages in training documents by spaced-seed hashes.

A seed is a fixed mask over a few consecutive words; words at its open positions
do not count, so a passage with some words replaced still shares seeds. The masks
are chosen so that every passage that the comparison accepts shares one. The
seeds of benchmark and documents meet in a join. Around each hit the two texts
are laid over each other and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowlabel.llm.membership import may_hold, member_filter
from rowlabel.llm.words import Words, mix, slices, words_of
from rowlabel.session import materialize

COMPARED = 13
# Each mask with the lengths of the items it serves; COMPARED stands for longer ones too.
MASKS = (("1111", 5, 7), ("11011", 5, 7), ("10111", 5, 12), ("11101", 5, 12), ("100111", 8, 11), ("1101001", 8, 11),
         *((mask, COMPARED, COMPARED) for mask in ("11101011", "1100100111", "111111", "1011000111", "111000101001", "11101101")))
SPAN = max(len(mask) for mask, _, _ in MASKS)
EQUAL = 0.75
REACH = 32

_HITS = "hits array<struct<hash:bigint,at:int>>"


def _seeds(words: Words, masks: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes for each of the given masks."""
    h = words.hash
    for k in masks:
        mask = MASKS[k][0]
        at = np.flatnonzero(words.starts_run(len(mask)))
        total = np.full(len(at), k, np.uint64)
        for i in (i for i, bit in enumerate(mask) if bit == "1"):
            total = total * np.uint64(0xD1342543DE82EF95) + h[at + i]
        yield at, mix(total)


def _benchmark_seeds(batches):
    for batch in slices(batches):
        w = words_of(batch["text"], lower=True, marks=True)
        rows, sizes = w.text_of_word(), np.diff(w.first)
        for (_, least, most), (at, hashes) in zip(MASKS, _seeds(w, range(len(MASKS)))):
            size = np.minimum(sizes[rows[at]], COMPARED)
            keep = (size >= least) & (size <= most)
            at, hashes = at[keep], hashes[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["item_id"].take(pa.array(rows[at])),
                 pa.array((at - w.first[rows[at]]).astype(np.int32)), pa.array(sizes[rows[at]].astype(np.int32))],
                ["hash", "item_id", "item_at", "item_words"])


def _regions(members, masks):
    """Stretches of documents around words whose seeds may be in the benchmark."""
    def run(batches):
        for batch in slices(batches):
            w = words_of(batch["text"], lower=True, marks=True)
            found = [(at[hit], h[hit]) for at, h in _seeds(w, masks) if len(hit := np.flatnonzero(may_hold(members.value, h)))]
            if not found:
                continue
            at, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            row = np.searchsorted(w.first, at, "right") - 1
            cuts = np.flatnonzero((np.diff(row) > 0) | (np.diff(at) > 2 * REACH)) + 1
            out = []
            for i, j in zip([0, *cuts], [*cuts, len(at)]):
                low = max(w.first[row[i]], at[i] - REACH)
                high = min(w.first[row[i] + 1], at[j - 1] + SPAN + REACH)
                out.append((batch["doc_id"][int(row[i])].as_py(), int(low - w.first[row[i]]), w.hash[low:high].tobytes(),
                            [{"hash": int(h), "at": int(p)} for h, p in zip(hashes[i:j].view(np.int64), at[i:j] - low)]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (
                pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))))],
                ["doc_id", "region", "words", "hits"])
    return run


def _item_words(batches):
    for batch in slices(batches):
        w = words_of(batch["text"], lower=True, marks=True)
        cut = [w.hash[i:j].tobytes() for i, j in zip(w.first, w.first[1:])]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(cut, pa.binary())], ["item_id", "item"])


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Compare an item with a document, its first word laid on word ``shift``.

    Gives the first compared word of the document, the number of words compared
    and the number that are equal; None unless some COMPARED neighbouring words
    (all of a shorter item) are equal in EQUAL of their places.
    """
    low, high = max(0, shift), min(len(document), shift + len(item))
    size = min(COMPARED, len(item))
    if high - low < size:
        return None
    same = document[low:high] == item[low - shift:high - shift]
    total = np.concatenate(([0], np.cumsum(same)))
    good = np.flatnonzero(total[size:] - total[:-size] >= EQUAL * size)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + size
    return low + first, last - first, int(total[last] - total[first])


def _compared(batches):
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            found = overlap(np.frombuffer(x["words"], np.uint64), np.frombuffer(x["item"], np.uint64), x["shift"])
            if found:
                rows.append((x["doc_id"], x["item_id"], x["region"] + found[0], found[1], found[2]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                ["doc_id", "item_id", "word", "n_words", "n_equal"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of documents that repeat a benchmark text, one row per pair.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Letter case and punctuation do not count. Returns doc_id,
    item_id, word (where the passage starts, from 0), n_words and n_equal of the
    longest such passage; ties go to the earlier one.

    Texts that are null, empty or under five words match nothing; items of up
    to COMPARED words match as a whole only. Rows without an id are left out. Repeated
    rows and repeated benchmark texts each count once per pair of ids.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
    seeds = materialize(items.mapInArrow(_benchmark_seeds, "hash long, item_id long, item_at int, item_words int"),
                        spark, "benchmark-seeds")
    sizes = [r[0] for r in seeds.select(F.least("item_words", F.lit(COMPARED))).distinct().collect()]
    masks = tuple(k for k, (_, least, most) in enumerate(MASKS) if any(least <= n <= most for n in sizes))
    members = spark.sparkContext.broadcast(member_filter(seeds, F.col("hash")))
    regions = materialize(docs.mapInArrow(_regions(members, masks),
                                          f"doc_id long, region int, words binary, {_HITS}"), spark, "benchmark-hits")
    pairs = (regions.select("doc_id", "region", F.inline("hits")).join(seeds, "hash")
             .select("doc_id", "region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    found = (pairs.join(regions.select("doc_id", "region", "words").dropDuplicates(["doc_id", "region"]), ["doc_id", "region"])
             .join(items.mapInArrow(_item_words, "item_id long, item binary").distinct(), "item_id")
             .select("doc_id", "region", "words", "item_id", "item", "shift")
             .mapInArrow(_compared, "doc_id long, item_id long, word int, n_words int, n_equal int"))
    best = F.max_by(F.struct("word", "n_words", "n_equal"), F.struct("n_words", "n_equal", -F.col("word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark text, with all their columns.

    Documents without an id cannot be judged and stay.
    """
    return docs.join(benchmark_overlaps(docs, benchmark).select(F.col("doc_id")), "doc_id", "left_anti").select(*docs.columns)
