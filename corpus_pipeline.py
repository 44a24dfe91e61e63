"""Turns raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder), docs being what the stage before kept,
and its result is written before the next one starts. All but the last return
the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowlabel.llm.bpe import decode_ids, encode_texts
from rowlabel.llm.decontamination import without_benchmark
from rowlabel.llm.language_id import in_known_language
from rowlabel.llm.near_dedup import without_near_copies
from rowlabel.llm.substring_dedup import with_repeats_removed
from rowlabel.session import materialize
from rowlabel.tables import load


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-copies."""
    return without_near_copies(docs)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return with_repeats_removed(docs)


def no_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark text."""
    return without_benchmark(docs, load(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of each document's tokens, their number and a digest of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", known_languages),
    ("MinHash near-dedup", one_of_each_group),
    ("substring dedup", passages_once),
    ("benchmark decontamination", no_benchmark_texts),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, "corpus")
    return docs
