"""The text operators applied to the tables of a data folder, whole tables each."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowlabel.llm.bpe import decode_ids, encode_texts
from rowlabel.llm.decontamination import benchmark_overlaps
from rowlabel.llm.filter_audit import audit_filters, failing_ids, with_labels
from rowlabel.llm.language_id import identify_languages, language_samples
from rowlabel.llm.language_model import score_texts
from rowlabel.llm.licenses import find_licenses, train_classifier
from rowlabel.llm.merkle import hash_tree, record_digest
from rowlabel.llm.near_dedup import near_copies
from rowlabel.llm.packing import pack_documents
from rowlabel.llm.shards import shuffle_into_shards
from rowlabel.llm.substring_dedup import remove_repeats
from rowlabel.llm.top_k import top_k
from rowlabel.llm.url_filter import UrlRule, judge_urls
from rowlabel.tables import load


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document passage that repeats a benchmark text."""
    return benchmark_overlaps(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated 50-word windows are gone."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, on 2-word shingles."""
    return near_copies(load(spark, data_dir, "documents"), shingle_words=2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, language_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = decode_ids(encode_texts(load(spark, data_dir, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, on whole-number components.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = load(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards of equal row counts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    placed = shuffle_into_shards(load(spark, data_dir, "documents"), 40, "doc_id", size)
    return placed.select("record.*", "shard", "slot").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


SITE_RULES = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"),
              UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/"))
SPAM_WORDS = ("casino", "bet", "bets", "betting", "gambling", "poker", "ads", "adserver", "advertising", "track", "tracker", "tracking",
              "adult", "porn", "sex", "xxx", "pills", "viagra", "spam")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled: by site rules, else by spam words in its host."""
    judged = judge_urls(load(spark, data_dir, "pages"), [*SITE_RULES, *(UrlRule("block", f"*{w}") for w in SPAM_WORDS)])
    return judged.withColumn("rule", F.when(~F.startswith("rule", F.lit("*")), F.col("rule")))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is, learned from four fifths of them."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = load(spark, data_dir, "documents")
    return find_licenses(docs, train_classifier(docs))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies in training sequences of 2,048 tokens.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(load(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over the documents, checked against a copy of which a third was lower-cased."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(F.col("text"))
    return hash_tree(load(spark, data_dir, "documents"), "lang", "doc_id", record_digest(*fields, F.col("text")),
                     record_digest(*fields, copy)).drop("lang")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, in each of their 120 orders."""
    rows, failing = failing_ids(spark, load(spark, data_dir, "documents"))
    return audit_filters(with_labels(rows, load(spark, data_dir, "labels")), failing)
