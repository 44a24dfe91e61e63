"""Group near-copies of documents: MinHash finds candidates, full sets confirm.

One hash of every shingle fills a signature of 240 bins; an empty bin takes the
value of the first full bin in its own fixed random order, which makes equal
bins as likely as shingles are shared. Six bins make a band, and documents that
agree in a band meet in its bucket. A bucket offers no pairs of its members but
stars: its centre is compared with each member that is not in its group yet.
The first centre is the member with most neighbours in all its buckets, which
in a family of copies is the one they stem from; the next seven follow. Of its
large buckets, which mostly hold the same family, a document enters only one.

What the stars leave apart is compared in blocks: in each bucket that still
holds several groups, every member outside the largest group meets all others.
A block pair is one row, and of its documents only those go on to the full
comparison whose bins do not already rule a link out.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowlabel.llm.components import components
from rowlabel.llm.membership import may_hold, member_filter
from rowlabel.llm.words import Words, mix, release_memory, run_hashes, slices, words_of
from rowlabel.session import materialize

BANDS = 40
BAND_BINS = 6
CENTRES = 8
LARGE = 64
BLOCK = 256
_BINS = BANDS * BAND_BINS
MARKS = 1024
_ORDER = np.argsort(np.random.default_rng(7).random((_BINS, _BINS)), axis=1).argsort(axis=1).astype(np.uint8)
_WEIGHTS = mix(np.arange(1, BAND_BINS + 1, dtype=np.uint64)) | np.uint64(1)
_PAIR = ["doc_id", "other", "group_id", "other_group"]
_PAIRS = "doc_id long, other long, group_id long, other_group long"
_BAND = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def _shingles(w: Words, size: int) -> list[np.ndarray]:
    """Each text's set of word runs as sorted hashes; a shorter text is one run."""
    runs, counts = run_hashes(w.hash, size), np.diff(w.first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        runs[w.first[i]] = run_hashes(w.hash[w.first[i]:w.first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i])
    ends = w.first[:-1] + np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return [np.unique(runs[i:j]) for i, j in zip(w.first[:-1], ends)]


def _edges(count: int) -> np.ndarray:
    return (np.arange(count, dtype=np.float64) * 2.0 ** 64 / count).astype(np.uint64)


_EDGES, _MARK_EDGES = _edges(_BINS), _edges(MARKS)


def _bins(shingles: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least hash in each of the ranges of hashes, and which ranges hold one."""
    first = np.searchsorted(shingles, edges)
    full = first < np.append(first[1:], len(shingles))
    out = np.zeros(len(edges), np.uint64)
    out[full] = shingles[first[full]]
    return out, full


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each range, empty ranges filled from others."""
    out, full = _bins(shingles, _EDGES)
    if not full.all():
        donors = np.flatnonzero(full)
        out[~full] = out[donors[_ORDER[~full][:, donors].argmin(axis=1)]]
    return out


def _digests(size: int):
    def run(batches):
        for batch in slices(batches):
            keys, counts, bands = [], [], []
            for doc, s in zip(batch["doc_id"].to_pylist(), _shingles(words_of(batch["text"], lower=True), size)):
                counts.append(len(s))
                if len(s):
                    keys.append((mix(s).sum(), mix(s ^ _WEIGHTS[0]).sum()))
                    bands.append(mix((signature(s).reshape(BANDS, BAND_BINS) * _WEIGHTS).sum(axis=1) ^ _BAND).view(np.int64))
                else:
                    keys.append((np.uint64((doc or 0) % 2 ** 64), np.uint64(0)))
                    bands.append(None)
            a, b = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(a), pa.array(b),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "a", "b", "bands"])
    return run


def _in_shared(members):
    """A document's buckets, without those that surely hold no other document."""
    def run(batches):
        for batch in batches:
            buckets = batch["bands"].flatten().to_numpy()
            docs = np.repeat(batch["doc_id"].to_numpy(), BANDS)
            keep = may_hold(members.value, buckets.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(docs[keep]), pa.array(buckets[keep])], ["doc_id", "bucket"])
    return run


def _sets_of(members, size: int):
    """Sorted shingle hashes of the documents whose id may be in the set."""
    def run(batches):
        for batch in batches:
            held = batch.filter(pa.array(may_hold(members.value, mix(batch["doc_id"].to_numpy().view(np.uint64)))))
            for some in slices([held], "text", 1 << 20):
                sets = [s.tobytes() for s in _shingles(words_of(some["text"], lower=True), size)]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])
    return run


def _id_hashes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(mix(batch["doc_id"].to_numpy().view(np.uint64)).view(np.int64))], ["hash"])


def _linked(percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    def run(batches):
        release_memory()
        for batch in batches:
            keep = []
            for s, t in zip(batch["shingles"], batch["other_shingles"]):
                s, t = (np.frombuffer(x.as_buffer(), np.uint64) for x in (s, t))
                both = len(np.intersect1d(s, t, assume_unique=True)) if min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)) else 0
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays([batch[c] for c in _PAIR], _PAIR).filter(pa.array(keep, pa.bool_()))
    return run


def marks_of(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of MARKS bins: 0 if empty, else 1 to 255 by its least hash."""
    least, full = _bins(shingles, _MARK_EDGES)
    return np.where(full, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def _marks(batches):
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch["shingles"]]
        marks = [marks_of(s).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary())],
                                         ["doc_id", "size", "marks"])


def may_be_linked(marks: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """False for those of the others whose sets are too unlike the first one.

    Where two bins differ, one set holds a shingle that the other lacks, so the
    differing bins are a lower bound of all differences. In large sets, which
    have more shingles than bins, the share of equal bins must also come within
    five standard deviations of the wanted similarity.
    """
    differ = (others != marks).sum(axis=1)
    either = ((others | marks) != 0).sum(axis=1)
    share = percent / 100
    return ((differ * (100 + percent) <= (size + sizes) * (100 - percent))
            & (either - differ >= either * share - 5 * np.sqrt(either * share * (1 - share))))


def _across(percent: int):
    """Pairs from two blocks that are in different groups and may be linked."""
    def columns(block):
        held = block.values
        marks = np.frombuffer(b"".join(held.field("marks").to_pylist()), np.uint8).reshape(-1, MARKS)
        return *(held.field(c).to_numpy() for c in ("doc_id", "group_id", "size")), marks

    def run(batches):
        for batch in batches:
            for few, many in zip(batch["few"], batch["many"]):
                docs, groups, sizes, marks = columns(many)
                out = []
                for doc, group, size, mark in zip(*columns(few)):
                    found = (groups != group) & may_be_linked(mark, size, marks, sizes, percent)
                    other, other_group = docs[found], groups[found]
                    later = other < doc
                    out += [np.where(later, doc, other), np.where(later, other, doc), np.where(later, group, other_group),
                            np.where(later, other_group, group)],
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], _PAIR)
    return run


def _left_apart(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, are in different groups so far and may be linked.

    Buckets are cut into blocks of about BLOCK members by a hash of their ids,
    and each pair of blocks is a row of its own, so that no task needs a whole
    bucket. Buckets that their centres have compared completely are left out.
    """
    placed = materialize(_with_group(members, groups), members.sparkSession, "near-placed")
    held = placed.groupBy("bucket", "group_id").agg(F.count("*").alias("n"))
    apart = (held.groupBy("bucket").agg(F.max(F.struct("n", "group_id")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("groups"))
             .where((F.col("groups") > 1) & (F.col("n") > CENTRES + 1))
             .select("bucket", F.col("most.group_id").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                     F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("few_blocks")))
    seats = materialize(placed.join(apart, "bucket"), members.sparkSession, "near-seats")
    marks = sets.join(seats.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_marks, "doc_id long, size long, marks binary")
    seats = seats.join(marks, "doc_id")
    block = F.collect_list(F.struct("doc_id", "group_id", "size", "marks"))

    def numbered(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    pair = ["bucket", "few_block", "many_block"]
    few = (seats.where("group_id != main").withColumn("few_block", numbered("few_blocks")).withColumn("many_block", every("blocks"))
           .groupBy(pair).agg(block.alias("few")))
    many = (seats.withColumn("many_block", numbered("blocks")).withColumn("few_block", every("few_blocks"))
            .groupBy(pair).agg(block.alias("many")))
    return (few.join(many, pair).select("few", "many")
            .mapInArrow(_across(percent), _PAIRS).distinct())


@contextmanager
def _small_batches(spark: SparkSession, rows: int = 500):
    """Hand rows to Python in small batches: a pair of documents may be large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` and group them.

    ``docs`` needs doc_id and text; other columns are ignored. A document's set
    holds its distinct runs of ``shingle_words`` words, A to Z lower-cased; with
    fewer words, all of them as one run. Two documents are linked if 100 times
    the common shingles reach ``percent`` times those of either. Returns one row
    per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, its own included) and kept (it is that smallest one).

    A document without words, with null or empty text, is linked with nothing.
    Rows without an id are linked with nothing too, have no component and are
    kept. Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id IS NOT NULL")
    digests = materialize(docs.mapInArrow(_digests(shingle_words), "doc_id long, n_shingles long, a long, b long, bands array<long>"),
                          spark, "near-digests")
    sets = materialize(digests.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("a", "b")
                       .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")), spark, "near-sets")
    shared = materialize(sets.select(F.explode("bands").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"),
                         spark, "near-buckets")
    known = spark.sparkContext.broadcast(member_filter(shared, F.col("bucket")))
    members = materialize(sets.select(F.col("first_id").alias("doc_id"), "bands").mapInArrow(_in_shared(known), "doc_id long, bucket long")
                          .join(shared, "bucket"), spark, "near-members")
    known.destroy()
    neighbours = materialize(members.groupBy("doc_id").agg(F.sum("n").alias("neighbours")), spark, "near-neighbours")
    ids = neighbours.mapInArrow(_id_hashes, "hash long")
    compared = spark.sparkContext.broadcast(member_filter(ids, F.col("hash")))
    with _small_batches(spark):
        held = materialize(named.mapInArrow(_sets_of(compared, shingle_words), "doc_id long, shingles binary"), spark, "near-shingles")
    compared.destroy()

    def confirm(pairs: DataFrame) -> DataFrame:
        """Of the pairs of documents, those that are linked."""
        found = (pairs.join(held, "doc_id").join(held.toDF("other", "other_shingles"), "other")
                 .select(*_PAIR, "shingles", "other_shingles").mapInArrow(_linked(percent), _PAIRS))
        with _small_batches(spark):
            return materialize(found, spark, "near-links")

    turn = F.row_number().over(Window.partitionBy("doc_id", F.col("n") > LARGE).orderBy(F.desc("n"), "bucket"))
    members = materialize(members.withColumn("turn", F.when(F.col("n") > LARGE, turn).otherwise(0)), spark, "near-turns")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("neighbours"), "doc_id"))
    centres = materialize(members.select("bucket", "doc_id").join(neighbours, "doc_id").withColumn("rank", rank)
                          .where(F.col("rank") <= CENTRES).select("bucket", "doc_id", "rank"), spark, "near-centres")
    groups, tested = spark.createDataFrame([], "doc_id long, group_id long"), spark.createDataFrame([], "doc_id long, other long")
    entered = members.where("turn <= 1")
    for facing in (centres.where("rank = 1"), centres, None):
        if facing is None:
            apart = _left_apart(members, groups, held, percent)
        else:
            facing = _with_group(facing, groups).toDF("bucket", "other", "other_group")
            later = F.col("doc_id") > F.col("other")
            apart = (_with_group(entered, groups).join(facing, "bucket").where("group_id != other_group")
                     .select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("other"),
                             F.when(later, F.col("group_id")).otherwise(F.col("other_group")).alias("group_id"),
                             F.when(later, F.col("other_group")).otherwise(F.col("group_id")).alias("other_group")).distinct())
        with _small_batches(spark):
            pairs = materialize(apart.join(tested, ["doc_id", "other"], "left_anti"), spark, "near-pairs")
        new = confirm(pairs)
        tested = tested.union(pairs.select("doc_id", "other"))
        if not new.isEmpty():
            groups = _joined_groups(groups, new)
    groups = groups.toDF("node", "component")
    first = sets.select("a", "b", "first_id").join(groups, F.col("first_id") == F.col("node"), "left")
    first = materialize(first.select("a", "b", F.coalesce("component", "first_id").alias("group_id")), spark, "near-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (digests.join(first, ["a", "b"], "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")))


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The group of each document, once new links join some groups; a group's smallest document is not listed."""
    merged = materialize(components(links.select("group_id", "other_group")), links.sparkSession, "near-groups").toDF("group_id", "into")
    moved = groups.join(merged, "group_id", "left").select("doc_id", F.coalesce("into", "group_id").alias("group_id"))
    return materialize(moved.union(merged), links.sparkSession, "near-groups")


def _with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the group that each document is in so far, at first its own."""
    return (members.select("bucket", "doc_id").join(groups.toDF("node", "component"), F.col("doc_id") == F.col("node"), "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group_id")))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-copies of a smaller doc_id, with all their columns."""
    copies = near_copies(docs, shingle_words, percent).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
