"""Packing, hash trees and filter audits against brute-force versions.

All texts here are invented for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowlabel.llm.filter_audit import audit_filters, failing_ids, with_labels
from rowlabel.llm.merkle import address, hash_tree, record_digest, subtree_size
from rowlabel.llm.packing import END, TextEncoder, cuts, pack_documents, powers_of_two, sequences, text_parts

DOCS = "doc_id long, text string, source string, lang string, ids binary, part string, tree string"


def words(rng, n):
    return " ".join(rng.choice(["Alpha", "beta", "gamma", "delta", "é", "X1"]) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Repeated, null, empty, short and long texts; null and repeated ids; clashing columns."""
    rng = random.Random(9)
    texts = [None, "", "", "one", "SHOUTING $ TEXT", words(rng, 60), words(rng, 60), "a b " * 400, words(rng, 3000), words(rng, 900)]
    texts += [words(rng, rng.randrange(1, 200)) for _ in range(70)] + [texts[5]] * 9 + ["<|endoftext|> stays one token"]
    made = [(i, t, rng.choice(["web", "web", "books", None, ""]), rng.choice(["en", "en", "en", "de", None, ""]), b"x", "p", "t")
            for i, t in enumerate(texts, 1)]
    return [*made, made[6], (None, "no id", "web", "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_is_packed_once(docs, rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = sorted((r[0] or 0, np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, END], "<u4").tobytes()) for r in rows)
    pieces = pack_documents(docs, tokenizer_file)
    held = pieces.collect()
    by_doc = defaultdict(list)
    for p in sorted(held, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"]
        if p["start"] == 0:
            by_doc[p["doc_id"] or 0].append(b"")
        open_texts = by_doc[p["doc_id"] or 0]
        at = next(i for i, t in enumerate(open_texts) if len(t) == 4 * p["start"])
        open_texts[at] += p["ids"]
    assert sorted((i, t) for i, texts in by_doc.items() for t in texts) == wanted
    filled = defaultdict(int)
    for p in sorted(held, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    padding = [0 if n & (n - 1) == 0 else 2048 - n for n in filled.values()]
    assert max(filled.values()) <= 2048 and max(padding) <= 16
    whole = sequences(pieces, pad_id=7).collect()
    assert len(whole) == len(filled)
    for s in whole:
        free = 0 if s["n_tokens"] & (s["n_tokens"] - 1) == 0 else 2048 - s["n_tokens"]
        assert len(s["ids"]) == 4 * (s["n_tokens"] + free) and s["ids"].endswith(b"\7\0\0\0" * free)


def test_cuts_add_up_and_fill_their_class():
    for length, pieces in enumerate(cuts(2048, 16)):
        assert sum(pieces) == length and all(2048 % p <= 16 for p in pieces)
        assert sum(powers_of_two(length)) == length


def test_long_texts_are_cut_where_no_token_reaches_across(tokenizer_file):
    tokenizer, text = Tokenizer.from_file(tokenizer_file), words(random.Random(2), 60_000) + "x" * 300_000
    parts = list(text_parts(text))
    assert len(parts) > 1 and "".join(parts) == text
    assert [i for p in parts for i in tokenizer.encode(p).ids] == tokenizer.encode(text).ids


def test_encoding_equals_the_tokenizers_library(tokenizer_file):
    rng = random.Random(4)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder, tokenizer = TextEncoder(file.read()), Tokenizer.from_file(tokenizer_file)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x0c", "\x1c", "\x85", "a", "It's", "you'll", "42", "é", "漢字", "!?", "_", "<|endoftext|>", "🙂", "x" * 70]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    for text in [*texts, " " * 60_000 + "a", "\n" * 60_000 + "a"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_of_an_empty_table(docs, tokenizer_file):
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_fill_the_table(levels):
    held = np.concatenate([address(levels, d, np.arange(8 ** d)) for d in range(levels)])
    assert sorted(held) == list(range(subtree_size(levels)))
    assert address(levels, 0, np.arange(1))[0] == 0


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def all_paths(leaves):
    """The root over some leaves and, for each, the digests beside its path."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, p in enumerate(at):
            paths[k].append((level[p // 8 * 8:p], level[p + 1:p // 8 * 8 + 8]))
        at, level = [p // 8 for p in at], [hashed(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


@pytest.mark.parametrize("levels", [2, 5])
def test_hash_tree_equals_a_plain_one(docs, rows, levels):
    def digest(i, text):
        return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = defaultdict(list)
    for i, text, _, lang, *_ in rows:
        changed = text.replace("a", "A") if text and i and i % 3 == 0 else text
        groups[lang].append((i is not None, i or 0, digest(i, text), digest(i, changed)))
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    trees = {n: all_paths([leaf for _, _, leaf, _ in sorted(groups[n])]) for n in names}
    root, above = all_paths([trees[n][0] for n in names])
    expected = []
    for name, upper in zip(names, above):
        subroot, paths = trees[name]
        for (known, i, leaf, folded), path in zip(sorted(groups[name]), paths):
            for left, right in path + upper:
                folded = hashed(*left, folded, *right)
            expected.append((name, i if known else None, leaf, subroot, root, hashed(*(d for p in path + upper for side in p for d in side)),
                             folded, folded == root))
    changed = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "a", "A")).otherwise(F.col("text"))
    found = hash_tree(docs, "lang", "doc_id", record_digest(docs.doc_id, docs.text), record_digest(docs.doc_id, changed), levels)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert not all(e[-1] for e in expected)


def test_hash_tree_of_an_empty_table(docs):
    found = hash_tree(docs.limit(0), "lang", "doc_id", record_digest(docs.text))
    assert found.count() == 0 and found.columns[:3] == ["lang", "doc_id", "leaf"]


def failed_filters(rows):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, source, *_ in rows:
        text, held = text or "", (text or "").encode().split()
        yield i, source or "", {name for name, fails in (
            ("A", len(held) < 50), ("B", 100 * len(set(held)) < 65 * len(held)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", i is not None and first[text] < i)) if fails}


def test_audit_equals_running_every_order(spark, docs, rows):
    labels = {i: (zlib.crc32(b"%d" % i) % 2, i % 5 == 0) for i in range(1, 60)}
    table = [(i, good, int(toxic)) for i, (good, toxic) in labels.items()] + [(3, None, None), (None, 1, 1)]
    held, failing = failing_ids(spark, docs)
    found = audit_filters(with_labels(held, spark.createDataFrame(table, "doc_id long, quality int, toxic int")), failing).collect()
    checked, expected, totals = list(failed_filters(rows)), {}, defaultdict(int)
    for part in {p for _, p, _ in checked}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in checked if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                fails = [f for _, p, f in checked if p == part and name in f]
                totals[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(f == {name} for f in fails),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
    assert len(found) == len(expected)
    for r in found:
        key = tuple(r[:3])
        assert tuple(r[3:9]) == expected[key]
        assert r["shapley"] == totals[r["part"], r["filter_order"][r["step"] - 1]]


def test_audit_of_an_empty_table(spark, docs):
    held, failing = failing_ids(spark, docs.limit(0))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(with_labels(held, labels), failing).count() == 0
