"""Pack tokenized documents into sequences of equal length (harmonic packing).

Class k holds pieces of about 1/k of a sequence, so k of them fill one. Whole
sequences are cut off a document first; the rest goes into as few pieces as fit
the classes closely. Every task fills the sequences of its own documents and
needs to know nothing of the others, so nothing is shuffled. What a class has
left at the end of a task is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from rowlabel.llm.words import slices

CAPACITY = 2048
PADDING = 16
END = 1
LONGEST = 1 << 18
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BETWEEN_WORDS = re.compile(r"(?<=[!-~])(?= [A-Za-z0-9])")
_UNCOMMON = re.compile(r"[^\x00-\u0500\u2000-\u206f]").search
_ENDLESS_SPACE = re.compile(r"\s{50000}").search

PIECES = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"


@cache
def cuts(capacity: int, padding: int) -> list[tuple[int, ...]]:
    """For each length below ``capacity``, the fewest pieces that it makes.

    A piece of length s is allowed if as many as fit into a sequence leave at
    most ``padding`` tokens of it free.
    """
    allowed = [s for s in range(capacity, 0, -1) if capacity % s <= padding]
    best: list[tuple[int, ...]] = [()]
    for length in range(1, capacity):
        best.append(min(((s, *best[length - s]) for s in allowed if s <= length), key=len))
    return best


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to a length, largest first."""
    return [1 << i for i in range(length.bit_length() - 1, -1, -1) if length >> i & 1]


def text_parts(text: str) -> Iterator[str]:
    """Cut a very long text between two words, where no token reaches across."""
    at = 0
    while len(text) - at > LONGEST and (cut := _BETWEEN_WORDS.search(text, at + LONGEST)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class TextEncoder:
    """Ids of texts by a byte-level BPE tokenizer, given as its JSON text.

    Its ids must follow the order of its merges; they then rank the merges, which
    is all that the faster of the two libraries here needs. Texts with special
    tokens, endless white space or characters whose class differs between
    versions of Unicode go to the other one, which reads the whole definition.
    """

    def __init__(self, definition: str):
        held = json.loads(definition)
        # a byte is written as the character of that number if it prints, else as one from 256 on
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = [t["content"] for t in held["added_tokens"]]
        vocab = held["model"]["vocab"]
        merged = [vocab[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in held["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this tokenizer do not follow the order of its merges")
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in self.special}
        self.fast = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        out = array("I")
        for part in text_parts(text):
            if _UNCOMMON(part) or any(s in part for s in self.special) or len(part) > 50_000 and _ENDLESS_SPACE(part):
                out.extend(self.full.encode(part, add_special_tokens=False).ids)
            else:
                out.extend(self.fast.encode_ordinary(part))
        return out.tobytes()


class Bins:
    """The sequences that one task fills. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_id: int, capacity: int, padding: int):
        self.next_id, self.capacity, self.cuts = first_id, capacity, cuts(capacity, padding)
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        for size in (*[self.capacity] * (total // self.capacity), *self.cuts[total % self.capacity]):
            held = self.open.setdefault(self.capacity // size, [])
            held.append((doc_id, at, ids[4 * at:4 * (at + size)], total))
            at += size
            if len(held) == self.capacity // size:
                self.close(held)
                held.clear()

    def close(self, held: list[tuple]) -> None:
        """Make one sequence of these pieces."""
        offset = 0
        for doc_id, start, ids, total in held:
            self.done.append((doc_id, start, ids, len(ids) // 4, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> None:
        """Close what each class still holds, in sequences whose lengths are powers of two."""
        for held in self.open.values():
            rest = list(reversed(held))
            for size in powers_of_two(sum(len(ids) for _, _, ids, _ in held) // 4):
                taken = []
                while size:
                    doc_id, start, ids, total = rest.pop()
                    taken.append((doc_id, start, ids[:4 * size], total))
                    if len(ids) > 4 * size:
                        rest.append((doc_id, start + size, ids[4 * size:], total))
                    size -= len(taken[-1][2]) // 4
                self.close(taken)
        self.open = {}

    def rows(self) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4)
        columns = zip(*self.done) if self.done else [()] * len(types)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                           ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])
        self.done = []
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, padding: int = PADDING) -> DataFrame:
    """Place the tokens of every whole text in sequences of at most ``capacity``.

    ``docs`` needs doc_id and text; other columns are ignored. A document is its
    text's token ids and the id END behind them. Returns one row per piece:
    doc_id, start (ids of the document before it), ids (32-bit little-endian
    integers), length, doc_tokens (ids of the whole document), sequence_id and
    offset (ids before it in that sequence).

    A full sequence has at most ``padding`` free places. A null or empty text is
    END alone. Rows without an id, and rows that repeat one, are packed like all
    others. Sequence ids are unique, not gapless. The packing follows the order
    of rows in each partition, so write the result before using it twice.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder, end = TextEncoder(shared.value), array("I", [END]).tobytes()
        bins = Bins(TaskContext.get().partitionId() << 33, capacity, padding)
        for batch in slices(batches, "text", 1 << 20):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                bins.add(doc_id, encoder.encode(text or "") + end)
            yield bins.rows()
        bins.finish()
        yield bins.rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def sequences(pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids.

    ``ids`` are 32-bit little-endian integers, padded with ``pad_id`` up to
    ``capacity``, except where the number of tokens is a power of two.
    """
    held = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    joined = F.aggregate(held, F.lit(b""), lambda a, b: F.concat(a, b))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    full = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
    pad = F.lit(int(pad_id).to_bytes(4, "little"))
    return whole.withColumn("ids", F.rpad("ids", (full * 4).cast("int"), pad))
