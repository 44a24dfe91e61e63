"""Remove long passages that an earlier document already holds.

A window is 50 consecutive words. A count-min sketch, merged from sketches of
all partitions, first tells which windows may occur more than once; only those
are grouped exactly. The sketch never counts too little, so no repeat is lost.

It counts a window under its anchor: the 8-word phrase in it with the lowest
hash. Equal windows have equal anchors, neighbouring windows mostly share
theirs, so the sketch holds about one entry for every 20 words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowlabel.llm.membership import bitmap
from rowlabel.llm.words import mix, run_hashes, run_minima, slices, words_of
from rowlabel.session import materialize

WINDOW = 50
PHRASE = 8
ROWS = 2
WIDEST = 29  # at most 2 * 2^29 cells, 128 MB as bits


def _width(text_bytes: int) -> int:
    """Bits of a cell number: four cells for each anchor expected in the texts."""
    return min(WIDEST, max(16, int(text_bytes / 30).bit_length()))


def _cells(anchors: np.ndarray, width: int) -> list[np.ndarray]:
    return [(mix(anchors + np.uint64(i)) >> np.uint64(64 - width)) + np.uint64(i << width) for i in range(ROWS)]


def _sketches(width: int):
    """Cells and counts of the anchors, summed for each slice of a partition."""
    def run(batches):
        for batch in slices(batches):
            w = words_of(batch["text"])
            anchors = run_minima(run_hashes(w.hash, PHRASE), WINDOW - PHRASE + 1)
            at = np.flatnonzero(w.starts_run(WINDOW))
            anchors, text = anchors[at], w.text_of_word()[at]
            new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))[:len(at)]
            cells, counts = np.unique(np.concatenate(_cells(anchors[new], width)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(counts.astype(np.int64))], ["cell", "n"])
    return run


def _repeated_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """Bitmap of the cells that the merged sketch counts twice or more."""
    counted = docs.select("text").mapInArrow(_sketches(width), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return bitmap(counted.where("n > 1"), F.col("cell"), ROWS << width)


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)).astype(np.int32)), pa.array(values.astype(np.int32)))


def _windows(repeated, width: int):
    """Windows that may repeat, as a 128-bit key, the document and the places.

    Of equal windows in one slice, only those of its smallest document still
    have to meet other slices. The rest are repeats already: they come out as
    one row for each document, marked ``known``, under keys of their own.
    """
    def run(batches):
        for batch in slices(batches, "text", 8 << 20):
            w = words_of(batch["text"])
            anchors = run_minima(run_hashes(w.hash, PHRASE), WINDOW - PHRASE + 1)
            at = np.flatnonzero(w.starts_run(WINDOW))
            keep = np.ones(len(at), bool)
            for cells in _cells(anchors[at], width):
                keep &= (repeated.value[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) > 0
            at = at[keep]
            if not len(at):
                continue
            text = w.text_of_word()[at]
            doc, place = batch["doc_id"].to_numpy(zero_copy_only=False)[text], at - w.first[text]
            a = run_hashes(w.hash, WINDOW)[at]
            b = run_hashes(w.hash ^ np.uint64(0x5851F42D4C957F2D), WINDOW, 0xA24BAED4963EE407)[at]
            order = np.lexsort((place, doc, b, a))
            a, b, doc, place = a[order], b[order], doc[order], place[order]
            new_key = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            least = doc[np.maximum.accumulate(np.where(new_key, np.arange(len(a)), 0))]
            known = doc > least
            open_places, cuts = place[~known], np.flatnonzero(new_key[~known])
            by_doc = np.argsort(doc[known], kind="stable")
            known_doc = doc[known][by_doc]
            known_cuts = np.flatnonzero(np.concatenate(([True], known_doc[1:] != known_doc[:-1]))) if len(known_doc) else by_doc
            known_ids = known_doc[known_cuts]
            for keys, ids, places, flag in (
                    ((a[~known][cuts], b[~known][cuts]), doc[~known][cuts], _lists(open_places, cuts), False),
                    ((mix(known_ids.view(np.uint64)), np.zeros(len(known_ids), np.uint64)), known_ids,
                     _lists(place[known][by_doc], known_cuts), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), pa.array(ids), places,
                     pa.array(np.full(len(ids), flag))], ["a", "b", "doc_id", "places", "known"])
    return run


def _cut(texts: pa.Array, marked: pa.Array) -> pa.Array:
    """Drop the words of each text that its marked windows cover."""
    counts, removed, kept = [], [], []
    for text, places in zip(texts.cast(pa.binary()), marked):
        words = left = (text.as_py() or b"").split()
        if places.is_valid and len(words):
            change = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(places.values.to_numpy())
            starts = starts[starts + WINDOW <= len(words)]
            change[starts] += 1
            change[starts + WINDOW] -= 1
            left = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
        counts.append(len(words))
        removed.append(len(words) - len(left))
        kept.append(b" ".join(left))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def _repeated_places(docs: DataFrame) -> DataFrame:
    """Where repeated windows start in each document: doc_id, places."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    width = _width(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, width))
    windows = docs.mapInArrow(_windows(repeated, width), "a long, b long, doc_id long, places array<int>, known boolean")
    # a slice gives a window at most once, so even a very common one has few rows here
    least = F.min("doc_id").over(Window.partitionBy("a", "b"))
    places = materialize(windows.withColumn("least", least).where("known OR doc_id > least")
                         .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")), docs.sparkSession, "repeated-places")
    repeated.destroy()
    return places


def _with_cuts(docs: DataFrame) -> DataFrame:
    """Each row as a struct, beside what is left of its text."""
    cut = F.arrow_udf(_cut, "struct<n_words:bigint,n_removed:bigint,kept:string>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(_repeated_places(docs), "doc_id", "left").select("row", cut("row.text", "places").alias("cut"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop every word inside a window that also starts in a smaller doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. Windows are
    judged on the texts as given. Returns one row per document: doc_id, n_words,
    n_removed and kept, the remaining words joined by one space.

    A null or empty text has no words; a text of under 50 words keeps all of
    them. Rows without an id are compared with nothing and keep all words. Rows
    that repeat an id count as that one document and get the same places removed.
    """
    return _with_cuts(docs.select("doc_id", "text")).select("row.doc_id", "cut.*")


def with_repeats_removed(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without repeated passages.

    Only texts that lose words change, to the remaining words joined by one
    space, and an n_chars column with them; a document that loses all of its
    words goes.
    """
    cut = F.col("cut.n_removed") > 0
    new = {"text": F.col("cut.kept"), "n_chars": F.length("cut.kept")}
    columns = [F.when(cut, new[c]).otherwise(F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c)
               for c in docs.columns]
    return _with_cuts(docs).where(~cut | (F.col("cut.kept") != "")).select(*columns)
