"""The text operators against brute-force versions on small made-up texts.

All texts here are invented for the tests.
"""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import token_ids
from rowlabel.llm.bpe import Decoder, WordEncoder, decode_ids, encode_texts
from rowlabel.llm.components import components
from rowlabel.llm.decontamination import benchmark_overlaps, without_benchmark
from rowlabel.llm.language_id import identify_languages, in_known_language, language_samples
from rowlabel.llm.language_model import score_texts
from rowlabel.llm.licenses import find_licenses, train_classifier
from rowlabel.llm.near_dedup import near_copies, without_near_copies
from rowlabel.llm.queries import url_verdicts
from rowlabel.llm.shards import shuffle_into_shards
from rowlabel.llm.substring_dedup import remove_repeats, with_repeats_removed
from rowlabel.llm.top_k import top_k
from rowlabel.llm.url_filter import UrlRule, judge_urls
from rowlabel.llm.words import run_hashes, run_minima, words_of

DOCS = "doc_id long, text string, lang string, hash string, bucket int"


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near-copies, a shared passage, null, empty, short and long texts."""
    rng = random.Random(5)
    base, shared = words(rng, 120), words(rng, 70)
    near = base[:60] + ["other"] + base[61:]
    rows = [" ".join(base), " ".join(base), " ".join(near), None, "", " \t\n", "one", "ONE", "two words",
            " ".join(words(rng, 40) + shared + words(rng, 40)), " ".join(shared), "\n".join(words(rng, 30) + shared),
            " ".join(words(rng, 5000)), "a " * 300, " ".join(words(rng, 49))]
    return dict(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "clash", i) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, texts[1], None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def split(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_words_match_byte_split():
    rng = random.Random(1)
    texts = [None, "", "é b\x0bc", *("".join(rng.choice("ab \n\tC\xa0") for _ in range(rng.randrange(40))) for _ in range(500))]
    w, names = words_of(pa.array(texts)), {}
    for i, text in enumerate(texts):
        places = range(w.first[i], w.first[i + 1])
        assert [bytes(w.data[w.start[k]:w.end[k]]) for k in places] == split(text)
        for k, word in zip(places, split(text)):
            assert names.setdefault(word, w.hash[k]) == w.hash[k]
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("n", [1, 2, 5, 8, 50])
def test_runs_of_values(n):
    values = np.random.default_rng(0).integers(0, 3, 80).astype(np.uint64)
    hashes, seen = run_hashes(values, n), {}
    for i in range(len(values) - n + 1):
        assert seen.setdefault(tuple(values[i:i + n]), hashes[i]) == hashes[i]
    assert len(set(seen.values())) == len(seen)
    assert list(run_minima(values, n)) == [values[i:i + n].min() for i in range(len(values) - n + 1)]


def test_repeated_windows_go_from_later_documents(docs, texts):
    seen, expected = {}, {}
    for i, text in texts.items():
        held, gone = split(text), set()
        for k in range(len(held) - 49):
            if seen.setdefault(tuple(held[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(held), len(gone), b" ".join(w for k, w in enumerate(held) if k not in gone).decode())
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs).collect()}
    assert found.pop(None)[1] == 0
    assert found == expected
    kept = with_repeats_removed(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *(i for i, (_, gone, left) in expected.items() if left or not gone)}


def near_copy_sets(texts, size):
    """Shingle set and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        held = split(text, lower=True)
        sets[i] = {tuple(held[k:k + size]) for k in range(len(held) - size + 1)} or ({tuple(held)} if held else set())
    group = {i: i for i in sets}
    for a, b in product(sets, sets):
        if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_equal_brute_force(docs, texts, size):
    found = {r["doc_id"]: tuple(r)[1:] for r in near_copies(docs, size).collect()}
    assert found.pop(None)[1:] == (None, True)
    assert found == near_copy_sets(texts, size)


def test_large_family_of_near_copies_loses_no_link(spark):
    """Pairs of copies that are too far from their family's origin to be linked through it."""
    rng = random.Random(4)

    def changed(text, n):
        return [f"x{rng.randrange(10 ** 9)}" if k in places else w for places in [set(rng.sample(range(len(text)), n))] for k, w in enumerate(text)]

    origin = words(rng, 200, 10 ** 6)
    close = [changed(origin, 3) for _ in range(100)]
    far = [changed(origin, rng.choice((11, 13, 15))) for _ in range(120)]
    rows = close + far + [changed(text, 3) for text in far]
    rng.shuffle(rows)
    texts = {i: " ".join(text) for i, text in enumerate(rows)}
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == near_copy_sets(texts, 2)


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 21)} | {31: 30}


def test_benchmark_passages_with_substitutions(spark, docs):
    rng = random.Random(9)
    item, short = words(rng, 40, 9000), words(rng, 7, 9000)
    changed = [w if k % 9 else "new" for k, w in enumerate(item)]
    rows = [(101, " ".join(["x"] * 20 + item).upper()), (102, " ".join(changed)), (103, ", ".join(["y", *short, "z"])),
            (104, " ".join(reversed(item))), (105, None), (106, "")]
    held = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "a b"), (None, "x")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["word"], r["n_words"]) for r in benchmark_overlaps(held, benchmark).collect()}
    assert set(found) == {(101, 1), (102, 1), (103, 2)}
    assert found[101, 1] == (20, 40)
    assert {r["doc_id"] for r in without_benchmark(held, benchmark).where("doc_id > 100").collect()} == {104, 105, 106}


def test_short_benchmark_items_with_any_words_replaced(spark):
    """Every placement of as many replaced words as the comparison accepts."""
    items, rows = {}, []
    for n in (5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 18):
        items[n] = [f"i{n}w{k}" for k in range(n)]
        for places in combinations(range(n), min(n // 4, 3)):
            rows.append((n * 10000 + len(rows), " ".join("new" if k in places else w for k, w in enumerate(items[n]))))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {(i, i // 10000) for i, _ in rows}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    held = {i: rng.integers(-9, 9, 6).tolist() for i in range(900)}
    held |= {900: held[3], 901: [2 ** 40] * 6, 902: [1, 2]}
    frame = spark.createDataFrame([*held.items(), (903, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in top_k(frame.where("vec_id % 20 = 0 OR vec_id = 902"), frame, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert found == {q: sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q and len(v) == 6)[:5]
                     for q in held if q % 20 == 0}


def test_shards_hold_every_record_once(docs, texts, empty):
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = shuffle_into_shards(docs, 4, "doc_id", size, bucket_bytes=4000).select("record.doc_id", "shard", "slot").collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*texts, None])
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [4, 4, 4, 4]
    assert shuffle_into_shards(empty, 4, "doc_id", size).count() == 0


def test_url_rules(spark):
    urls = {1: "http://a.Example.net/en/x?q", 2: "http://b.net/", 3: "http://b.net", 4: "https://notnet/", 5: "https://fr.org/fr/", 6: None,
            7: "no mark", 8: "http://net/en", 9: "http://best-pills.com/", 10: "http://pillsbury.com/", 11: ""}
    rules = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("allow", "org/fr/"), UrlRule("block", "*pills")]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()}
    assert {i: r["rule"] for i, r in found.items() if r["rule"]} == {1: "example.net/en/", 2: "net/", 5: "org/fr/", 8: "net/", 9: "*pills"}
    assert (found[1]["host"], found[1]["path"], found[6]["host"], found[7]["path"]) == ("a.example.net", "/en/x", "", "")
    assert {i for i, r in found.items() if r["verdict"] == "block"} == {2, 8, 9}


def test_spam_hosts_are_blocked_where_no_site_rule_fits(spark, sf001):
    left = [r for r in url_verdicts(spark, sf001).collect() if r["rule"] is None]
    spam = {"casino-win", "free-bets", "ads-track", "adult-x", "cheap-pills", "spam-farm"}
    kinds = {(not spam.isdisjoint(r["host"].split(".")), r["verdict"]) for r in left}
    assert kinds == {(True, "block"), (False, "allow")}


def test_language_model_sums(spark, docs, texts, empty):
    training = docs.where("doc_id % 5 != 1")
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in [*split(t, lower=True), None])
    total = sum(counts.values())
    for r in score_texts(docs.where("doc_id IS NOT NULL"), training).collect():
        tokens = [*split(texts[r["doc_id"]], lower=True), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens))
        assert r["score"] < 0
    assert score_texts(empty, empty).count() == 0


def test_language_model_beats_word_counts_however_the_table_is_partitioned(spark, sf001):
    held = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    is_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    means = [score_texts(held.where(is_out), held.where(~is_out).repartition(n)).agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first() for n in (1, 24)]
    for score, base in means:
        assert score > base + 0.08
        assert score == pytest.approx(means[0][0], abs=1e-4)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_tokenizers_library(spark, docs, tokenizer_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder, decoder, rng = WordEncoder(definition), Decoder(definition), random.Random(4)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(30)))
             for letters in ("ab", "aeiouthrns", "aA's .,Σσé́ß<|endoftext|>1", "   字İ\U0001f600") for _ in range(300)]
    for text in [*texts, "x<|startoftext|>The end"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()).tolist() == ids, repr(text)
        assert decoder.decode(np.array(ids, np.int32)).decode() == library.decode(ids, skip_special_tokens=False) if ids else True
    rows = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in rows}[4] == ([], "")


def test_last_stage_decodes_its_ids(spark, docs, tokenizer_file):
    decoded = {r["doc_id"]: r["decoded"] for r in decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).collect()}
    found = {r["doc_id"]: r["decoded_sha256"] for r in token_ids(spark, docs, "").collect()}
    assert found == {i: sha256(text.encode()).hexdigest() for i, text in decoded.items()}


def test_languages_are_told_on_held_out_documents(spark, sf001, docs, empty):
    held = spark.read.parquet(f"{sf001}/documents.parquet")
    is_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(held.where(is_out), language_samples(held.where(~is_out))).join(held.select("doc_id", "lang"), "doc_id")
    right, kept = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.avg(F.col("accepted").cast("double"))).first()
    assert right > 0.95 and kept > 0.97
    odd = identify_languages(docs.limit(0).union(spark.createDataFrame([(1, None, None, None, 1), (2, "12 !", None, None, 1)], DOCS)), {"en": b"some text"})
    assert {(r["lang_pred"], r["score"]) for r in odd.collect()} == {("und", 0.0)}
    assert in_known_language(empty).count() == 0


def test_license_notices(spark, docs):
    rows = [(201, "intro\nReleased under the MIT License.\nmore"), (202, "Licensed under the Apache License, Version 2.0."),
            (203, "The version of the story is under the bed."), (204, None), (205, "")]
    held = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r["doc_id"], r["line"], r["family"]) for r in find_licenses(held, train_classifier(held)).collect()}
    assert found == {(201, 1, "MIT"), (202, 0, "Apache")}


def test_license_families(spark, docs):
    notices = {"All rights reserved": "Copyright 2020 Some Press. All rights reserved.", "LGPL": "Licensed under the GNU Lesser General Public License, version 3.",
               "AGPL": "Licensed under the GNU Affero General Public License, version 3.", "GPL": "Licensed under the GNU General Public License, version 3.",
               "ISC": "Released under the ISC License.", "CC0": "Licensed under CC0 1.0 Universal.", "Unlicense": "Released under the Unlicense."}
    held = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in find_licenses(held, train_classifier(docs)).collect()}
    assert found == set(enumerate(notices))


def test_license_notices_inside_long_lines(spark, docs):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, i) + ["Licensed under the Apache License, Version 2.0."] + words(rng, 300 - i))) for i in range(0, 300, 30)]
    rows += [(301, "The film was released under the title Black River."), (302, "He was released under the license of the king.")]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in find_licenses(held, train_classifier(docs)).collect()}
    assert found == {(i, "Apache") for i in range(0, 300, 30)}


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for frame in (remove_repeats(empty), without_near_copies(empty), without_benchmark(empty, benchmark), judge_urls(
            spark.createDataFrame([], "page_id long, url string"), [UrlRule("block", "net/")]), top_k(
            spark.createDataFrame([], "vec_id long, vector array<long>"), spark.createDataFrame([], "vec_id long, vector array<long>"))):
        assert frame.count() == 0


@pytest.mark.parametrize("text", ["\u00bd", "\u00b2\u00b3", "\u2460", "12 !", "", None])
def test_texts_without_a_letter_have_no_language(spark, text):
    found = identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), {"en": b"the house and the tree", "de": b"das haus und der baum"})
    assert found.first()["lang_pred"] == "und"
