"""Byte-pair encoding by longest matches with backtracking, and decoding.

An Aho-Corasick automaton finds the longest vocabulary token at each place of a
word. Tokens are taken greedily, as long as each new one may stand behind the
last: a table of token pairs holds whether merging would have left the pair
apart. If none fits, the last token gives way to its next shorter prefix. The
outcome equals merging pair by pair, in time linear in the length of the word.
"""

from __future__ import annotations

import json
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowlabel.llm.words import slices

LONGEST_CACHED = 60
MOST_DECODED = 1 << 20
_END = "\n"  # stands for the end of a word; no token holds it otherwise


class Recent(dict):
    """A dict of recently used entries: when it is full, those not used since it
    was last full are dropped."""

    def __init__(self, most: int, make):
        self.most, self.make, self.before = most, make, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes with a BPE vocabulary whose words end in a suffix.

    ``definition`` is the JSON text of a tokenizer that drops white space and has
    no decoder. Its own rules normalize the text and cut it into words.
    """

    def __init__(self, definition: str):
        held = json.loads(definition)
        model, suffix = held["model"], held["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.special = {text.encode(): np.int32(i).tobytes() for text, i in special.items()}
        self.parts = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if special else None
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        cut = held["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.plain = re.compile(cut.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")).findall
        marked = {t: t[:-len(suffix)] + _END if t.endswith(suffix) and t != suffix else t for t in model["vocab"]}
        self.ids = {marked[t]: i for t, i in model["vocab"].items()}
        size = max([*model["vocab"].values(), *special.values()]) + 1
        self.length, self.shorter = [0] * size, [-1] * size
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.length[i] = len(text)
            self.shorter[i] = next((self.ids[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self.ids), -1)
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.merged, self.made = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = (model["vocab"][t] for t in (left, right, left + right))
            self.merged[a, b] = rank
            self.made[whole] = (rank, a, b)
        self.runs, self.words, self.fits = Recent(100_000, self._run), Recent(200_000, self.word), Recent(60_000, self._stays_apart)

    def _stays_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves a followed by b as these two tokens.

        Undoes merges on both sides of the border, latest first. At each step
        the two neighbours must not have had an earlier merge with each other;
        of equal merges, the one further left comes first.
        """
        a, b = pair
        never = len(self.merged)
        a_until = b_until = never
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a and (not made_b or made_a[0] >= made_b[0]):
                a_until, a = made_a[0], made_a[2]
            elif made_b:
                b_until, b = made_b[0], made_b[1]
            else:
                return True

    def word(self, text: str) -> bytes:
        """Token ids of one word in byte letters, as 32-bit integers."""
        text += _END
        size, length, shorter, fits = len(text), self.length, self.shorter, self.fits
        longest = [0] * size
        best = [-1] * size
        for last, token in self.automaton.iter(text):
            long = length[token]
            start = last + 1 - long
            if long > longest[start]:
                longest[start], best[start] = long, token
        usable = [True] * (size + 1)
        usable[-2] = False  # the end mark is no token of its own
        out: list[int] = []
        at, token = 0, best[0]
        while True:
            end = at + length[token]
            if usable[end] and (not out or fits[out[-1], token]):
                out.append(token)
                if end == size:
                    return array("i", out).tobytes()
                at, token = end, best[end]
                continue
            token = shorter[token]
            if token < 0:
                usable[at] = False
                token = out.pop()
                at -= length[token]

    def _word_ids(self, word: str) -> bytes:
        return self.words[word] if len(word) <= LONGEST_CACHED else self.word(word)

    def _run(self, run: bytes) -> bytes:
        """Ids of a run of characters without white space, as 32-bit integers."""
        out = []
        for part in self.parts.split(run) if self.parts else [run]:
            if part in self.special:
                out.append(self.special[part])
                continue
            text = part.decode()
            if text.isascii() and text.isprintable():  # the same rules, in fewer steps
                words = self.plain(text.lower())
            else:
                words = [word for word, _ in self.split(self.normalize(text))]
            out += map(self._word_ids, words)
        return b"".join(out)

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole text in UTF-8."""
        known = self.runs
        out = [known[run] if len(run) <= LONGEST_CACHED else self._run(run) for run in text.split()]
        return np.frombuffer(b"".join(out), np.int32)


class Decoder:
    """Names of token ids: one table holds them all, each behind the other, a
    second one where each begins."""

    def __init__(self, definition: str):
        held = json.loads(definition)
        ids = held["model"]["vocab"] | {t["content"]: t["id"] for t in held["added_tokens"]}
        names = [b""] * (max(ids.values()) + 1)
        for text, i in ids.items():
            names[i] = text.encode() + b" "
        self.table = np.frombuffer(b"".join(names), np.uint8)
        self.offsets = np.cumsum([0, *map(len, names)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names joined by one space, in UTF-8."""
        out = []
        for i in range(0, len(ids), MOST_DECODED):
            some = ids[i:i + MOST_DECODED]
            start, size = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(size)
            out.append(self.table[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int).

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no ids. The tokenizer's file is read here and sent to the
    executors. Special tokens in a text are encoded as such; none is added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = WordEncoder(shared.value)
        for batch in slices(batches, "text", 4 << 20):
            ids = [encoder.encode(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
            cuts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(cuts, np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds the decoded text to rows of doc_id and ids; null ids decode to ''."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                texts = [decoder.decode(x.values.to_numpy()) if x.is_valid and len(x.values) else b"" for x in some["ids"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["ids"], pa.array(texts, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
