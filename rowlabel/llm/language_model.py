"""Score texts with a hashed maximum-entropy model over word classes.

A token's probability is that of its class, given the words before it, times
that of the token in its class. The class comes from a softmax over hashed
features: the word before, the one before that (a skip) and both together. In a
class the only feature is the word itself, whose best weight is its count.

Training compares how often features and classes occur together with how often
the model expects them to; the difference is the gradient of the likelihood. Both
are summed over all texts before the weights move, so the result does not depend
on how the table is partitioned. The number of feature buckets grows with the
vocabulary.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowlabel.llm.words import mix, slices, words_of
from rowlabel.session import materialize

CLASSES = 32
FEATURES = 3
BUCKET_BITS = (12, 17)  # at most 50 MB of weights
WORDS_PER_BUCKET = 256
STEP_TOKENS = 8192
PASSES = 2
RATE = 0.7
PRIOR_TOKENS = 200
FREQUENT = 1 << 17
PARTS = 32

_END = np.uint64(0x656E64)
_START = np.uint64(0x7374617274)


def _tokens(texts: pa.Array, buckets: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, classes and features of all tokens, and where each text begins.

    A word's class comes from its last two bytes; the end token has its own.
    """
    w = words_of(texts, lower=True)
    count = len(w.first) - 1
    at = np.arange(len(w.hash)) + w.text_of_word()
    ends = w.first[1:] + np.arange(count)
    tokens, classes = np.full(len(at) + count, _END), np.zeros(len(at) + count, np.int64)
    tokens[at] = w.hash
    last = w.data[w.end - 1].astype(np.uint64) if len(at) else np.zeros(0, np.uint64)
    before = np.where(w.end - w.start > 1, w.data[np.maximum(w.end - 2, 0)] if len(at) else last, 0).astype(np.uint64)
    classes[at] = 1 + (mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1)).astype(np.int64)
    first = np.concatenate(([0], ends + 1))
    one = np.concatenate(([_START], tokens[:-1]))[:len(tokens)]
    one[first[:-1]] = _START
    two = np.concatenate(([_START], one[:-1]))[:len(tokens)]
    two[first[:-1]] = _START
    parts = (mix(one), mix(two + np.uint64(1)), mix(one * np.uint64(31) + two))
    features = np.stack([(p % np.uint64(buckets)).astype(np.int64) + i * buckets for i, p in enumerate(parts)], axis=1)
    return tokens, classes, features, first


def _class_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes for a batch of sparse feature rows."""
    scores = weights[features[:, 0]]
    for i in range(1, FEATURES):
        scores += weights[features[:, i]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _add_expected(total: np.ndarray, weights: np.ndarray, features: np.ndarray) -> None:
    """Add each token's class probabilities to the rows of its features."""
    odds = np.exp(_class_odds(weights, features))
    for i in range(FEATURES):
        order = np.argsort(features[:, i], kind="stable")
        held, cuts = np.unique(features[order, i], return_index=True)
        total[held] += np.add.reduceat(odds[order], cuts)


def _partition_sums(buckets: int, shared):
    """A partition's tokens by feature and class, cut into parts.

    Without ``shared`` weights they are counted, else they are as the model expects them.
    """
    def run(batches):
        total = np.zeros((FEATURES * buckets, CLASSES))
        for batch in slices(batches):
            _, classes, features, _ = _tokens(batch["text"], buckets)
            for i in range(0, len(classes), STEP_TOKENS) if shared else ():
                _add_expected(total, shared.value, features[i:i + STEP_TOKENS])
            for i in range(FEATURES) if not shared else ():
                here = np.bincount((features[:, i] - i * buckets) * CLASSES + classes, minlength=buckets * CLASSES)
                total[i * buckets:(i + 1) * buckets] += here.reshape(buckets, CLASSES)
        # salted by partition, so that a repeated task gives the same rows
        salt = TaskContext.get().partitionId() % 64
        for i, part in enumerate(np.split(total.astype(np.float32), PARTS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([salt], pa.int32()), pa.array([part.tobytes()], pa.binary())],
                                                 ["part", "salt", "sums"])
    return run


def _summed(key, table):
    total = None
    for held in table["sums"]:
        part = np.frombuffer(held.as_buffer(), np.float32)
        total = part.astype(float) if total is None else total + part
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "salt": pa.array([0], pa.int32()),
                     "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _sums(texts: DataFrame, buckets: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Tokens of all texts by feature and class: counted, or as expected with ``weights``."""
    shared = None if weights is None else texts.sparkSession.sparkContext.broadcast(weights)
    kind = "part int, salt int, sums binary"
    found = texts.select("text").mapInArrow(_partition_sums(buckets, shared), kind)
    for keys in (("part", "salt"), ("part",)):
        found = found.groupBy(*keys).applyInArrow(_summed, kind)
    total = np.zeros((PARTS, FEATURES * buckets * CLASSES // PARTS), np.float32)
    for row in found.select("part", "sums").collect():
        total[row["part"]] = np.frombuffer(row["sums"], np.float32)
    if shared:
        shared.destroy()
    return total.reshape(-1, CLASSES)


def train(texts: DataFrame, class_tokens: np.ndarray, words: int) -> np.ndarray:
    """Class weights learned from all texts, given the tokens of each class and the number of distinct ones.

    A weight moves by the log ratio of counted to expected tokens. PRIOR_TOKENS
    tokens of average text are added to both, which keeps rare features near 0.
    """
    low, high = BUCKET_BITS
    buckets = 1 << min(max(int(words // WORDS_PER_BUCKET).bit_length(), low), high)
    usual = ((class_tokens + 1) / (class_tokens + 1).sum()).astype(np.float32)
    weights = np.tile(np.log(usual) / np.float32(FEATURES), (FEATURES * buckets, 1))
    counted = _sums(texts, buckets)
    for step in range(PASSES):
        # the first weights tell classes by their frequency alone, so no pass is needed for them
        expected = _sums(texts, buckets, weights) if step else counted.sum(axis=1, keepdims=True) * usual
        weights += np.float32(RATE) * np.log((counted + PRIOR_TOKENS * usual) / (expected + PRIOR_TOKENS * usual))
    return weights


def _counted(batches):
    """Tokens of a slice with their class and number."""
    for batch in slices(batches):
        tokens, classes, _, _ = _tokens(batch["text"])
        held, first, counts = np.unique(tokens, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(classes[first].astype(np.int32)),
                                          pa.array(counts.astype(np.int64))], ["token", "class", "n"])


def _scored(shared):
    """Sums over each text's tokens; ``rest`` has those that are not frequent."""
    def run(batches):
        weights, known, logs, norms = shared.value
        for batch in slices(batches):
            tokens, classes, features, first = _tokens(batch["text"], len(weights) // FEATURES)
            odds = np.concatenate([_class_odds(weights, features[i:i + STEP_TOKENS])[np.arange(len(c)), c] for i in range(0, len(tokens), STEP_TOKENS)
                                   for c in [classes[i:i + STEP_TOKENS]]]).astype(float) / np.log(10)
            place = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            hit = known[place] == tokens if len(known) else np.zeros(len(tokens), bool)
            common = np.where(hit, logs[place] if len(known) else 0.0, 0.0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (odds - norms[classes], common, hit.astype(np.int64))]
            cuts = np.concatenate(([0], np.cumsum(~hit)))[first].astype(np.int32)
            rows = mix(np.arange(len(batch), dtype=np.uint64) + np.uint64(uuid.uuid4().int % 2 ** 63))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows.view(np.int64)), pa.array(np.diff(first)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[~hit].view(np.int64)))],
                ["doc_id", "row", "n_tokens", "class_score", "common_score", "n_common", "rest"])
    return run


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent tokens, FREQUENT at most; tokens of similar frequency stay together."""
    grade = F.floor(F.log2("n") * 8)
    cut, held = None, 0
    for row in counts.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():  # a few hundred grades
        held += row["count"]
        if held > FREQUENT:
            break
        cut = row["grade"]
    return counts.where(grade >= cut if cut is not None else F.lit(False)).select("token", "n")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, learned from the texts of ``training``.

    Both frames need text, ``docs`` doc_id too; other columns are ignored. Tokens
    are words, A to Z lower-cased, and one end for each text; null counts as
    empty. Returns one row per row: doc_id, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (by smoothed token counts alone) and
    score (by the model). Without training texts all tokens are unknown.

    Counts cover all training texts. The most frequent tokens travel to the
    texts; the others of each text travel to the table of counts.
    """
    spark = docs.sparkSession
    counts = materialize(training.select("text").mapInArrow(_counted, "token long, class int, n long")
                         .groupBy("token", "class").agg(F.sum("n").alias("n")), spark, "lm-counts")
    sizes = {r["class"]: (r["n"], r["words"]) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    total, words = (sum(x) for x in zip(*sizes.values())) if sizes else (0, 0)
    norms = np.array([np.log10(n + 0.5 * (v + 1)) for n, v in (sizes.get(c, (0, 0)) for c in range(CLASSES))])
    class_tokens = np.array([sizes.get(c, (0, 0))[0] for c in range(CLASSES)], float)
    top = _frequent(counts).toPandas()
    known, number = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(float)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((train(training, class_tokens, words), known[order], np.log10(number[order] + 0.5), norms))
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scored(shared), "doc_id long, row long, n_tokens long, class_score double, common_score double, n_common long, rest array<bigint>"),
        spark, "lm-scores")
    rest = (scored.select("row", F.explode("rest").alias("token")).join(counts.select("token", "n"), "token")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.5) - np.log10(0.5).item()).alias("rest_score"), F.count("*").alias("n_rest")))
    tokens = F.col("common_score") + F.coalesce("rest_score", F.lit(0.0)) + F.size("rest") * np.log10(0.5).item()
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rest", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (tokens - F.col("n_tokens") * float(np.log10(total + 0.5 * (words + 1)))).alias("base_score"), (tokens + F.col("class_score")).alias("score"))
