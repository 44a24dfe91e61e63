"""Find licence notices: a trained classifier of word windows, confirmed by templates.

Lines are cut into overlapping windows of words, so that a notice counts as much
inside a long line as alone. A logistic regression on sparse word and word-pair
counts tells which licence family a window belongs to, or none. It learns from
the notices below, with words left out at random and other words around them,
and from other text: windows of the corpus, some of them much like a notice. A
prediction stands if it is probable enough, by a threshold set on examples kept
from training, and the window holds most words of one of the family's notices.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of each licence family, with the words that tell them from other text.
NOTICES = (
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "hereby granted"),
    ("Apache", "Licensed under the Apache License, Version 2.0.", "apache"),
    ("Apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at", "compliance license"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3.", "gnu"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("BSD", "Use of this source code is governed by a BSD-style license.", "bsd"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla"),
    ("Creative Commons", "Licensed under CC BY-NC 4.0.", "cc"),
    ("Creative Commons", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "creative commons"),
    ("All rights reserved", "All rights reserved.", "rights reserved"),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser"),
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version 3.", "gnu affero"),
    ("ISC", "Released under the ISC License.", "isc"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "hereby granted fee"),
    ("CC0", "Licensed under CC0 1.0 Universal.", "cc0"),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "waived copyright"),
    ("Unlicense", "Released under the Unlicense.", "unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered"),
    ("EPL", "Made available under the terms of the Eclipse Public License 2.0", "eclipse"),
    ("Boost", "Distributed under the Boost Software License, Version 1.0.", "boost"),
)
NONE = "none"
CLASSES = (NONE, *sorted({family for family, _, _ in NOTICES}))
VARIANTS = 60
OTHER_TEXTS = 2000
FEATURES = 1 << 13
SHARED = 0.6
WINDOW = 24
STEP = 8

_EVERYDAY = set("a all and any are as at can for form has in into is it made may mit not of or the this to with you".split())
_LETTER = r"[\p{L}\p{N}]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({_LETTER}+)"))


def _notice_words(notice: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", notice.lower())


def _needed() -> list[str]:
    """Words of which any window with SHARED of a notice's words holds one."""
    needed = set()
    for _, notice, telling in NOTICES:
        held = set(_notice_words(notice))
        ranked = sorted(held, key=lambda w: (w in _EVERYDAY, -len(w), w not in telling.split(), w))
        needed |= set(ranked[:int(len(held) * (1 - SHARED)) + 1])
    return sorted(needed)


def paragraphs(docs: DataFrame) -> DataFrame:
    """Non-empty lines of every whole text: doc_id, line (from 0), paragraph."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")).where("trim(paragraph) != ''")


def _like_notices(docs: DataFrame) -> DataFrame:
    """Windows of whole texts that hold SHARED of the words of some notice.

    Returns doc_id, row (tells repeated rows apart), line, words and seen (those
    notices, with the share of words found and whether all telling ones are).
    """
    spark, needed = docs.sparkSession, _needed()
    rows = [(notice, family, sorted(set(_notice_words(notice))), telling.split()) for family, notice, telling in NOTICES]
    templates = spark.createDataFrame(rows, "notice string, family string, held array<string>, telling array<string>").agg(
        F.collect_list(F.struct("notice", "family", "held", "telling")).alias("templates"))
    pattern = f"(?<!{_LETTER})(?:{'|'.join(needed)})(?!{_LETTER})"
    lines = (docs.where(F.lower("text").rlike(pattern))
             .select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
             .where(F.lower("paragraph").rlike(pattern))
             .select("doc_id", "row", "line", _words(F.col("paragraph")).alias("all")))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - WINDOW + STEP), F.lit(STEP))
    windows = (lines.select("doc_id", "row", "line", "all", F.explode(starts).alias("start"))
               .select("doc_id", "row", "line", F.slice("all", F.col("start"), WINDOW).alias("words"))
               .where(F.arrays_overlap("words", F.array(*map(F.lit, needed)))))
    seen = F.transform("templates", lambda t: F.struct(
        (F.size(F.array_intersect(t["held"], "words")) / F.size(t["held"])).alias("shared"), t["notice"].alias("notice"), t["family"].alias("family"),
        (F.size(F.array_except(t["telling"], "words")) == 0).alias("told")))
    return (windows.crossJoin(F.broadcast(templates)).withColumn("seen", F.filter(seen, lambda t: t["shared"] >= SHARED))
            .where("size(seen) > 0").drop("templates"))


def _drawn(windows: DataFrame) -> list[list[str]]:
    """At most OTHER_TEXTS windows, drawn by a hash."""
    return [r["words"] for r in windows.select("words").distinct().orderBy(F.xxhash64("words"), "words").limit(OTHER_TEXTS).collect()]


def _examples(other: list[list[str]], alike: list[list[str]]) -> list[tuple[float, list[str], bool]]:
    """Class, words and whether to keep from training, for all examples.

    Each notice gives VARIANTS copies without about a sixth of its words, and as
    many examples of other text that lack its telling words. Half of them stand
    between words of other texts.
    """
    rng, rows = random.Random(0), [(0, words) for words in other + alike]
    for family, notice, telling in NOTICES:
        for i in range(2 * VARIANTS):
            is_notice = i % 2 == 0
            held = [w for w in _notice_words(notice) if (is_notice if w in telling.split() else rng.random() > 1 / 6)]
            around = rng.choice(other)[:max(0, WINDOW - len(held))] if other and i % 4 > 1 else []
            cut = rng.randint(0, len(around))
            rows.append((CLASSES.index(family) if is_notice else 0, around[:cut] + held + around[cut:]))
    return [(float(label), words, rng.random() < 0.25) for label, words in rows]


def _threshold(odds: np.ndarray, labels: np.ndarray) -> float:
    """The share of a family against none from which most examples are told right."""
    best = odds[:, 1:].argmax(axis=1) + 1
    share = odds[np.arange(len(odds)), best] / (odds[np.arange(len(odds)), best] + odds[:, 0])
    cuts = np.linspace(0.05, 0.95, 91)
    right = ((share >= cuts[:, None]) == (best == labels)).sum(axis=1)
    return float(np.median(cuts[right == right.max()]))


def train_classifier(docs: DataFrame) -> PipelineModel:
    """Fit the family classifier and set its threshold.

    Learns from copies of the notices, from at most OTHER_TEXTS line beginnings of
    ``docs`` and from as many windows much like a notice but without its telling
    words. These samples are its bound.
    """
    spark = docs.sparkSession
    lines = paragraphs(docs).select("paragraph").orderBy(F.xxhash64("paragraph"), "paragraph").limit(OTHER_TEXTS)
    names = [(set(_notice_words(notice)), set(telling.split())) for _, notice, telling in NOTICES]
    other = [words for words in _drawn(lines.select(F.slice(_words(F.col("paragraph")), 1, WINDOW).alias("words")).where("size(words) > 0"))
             if not any(telling <= set(words) and 2 * len(held & set(words)) >= len(held) for held, telling in names)]
    alike = _drawn(_like_notices(docs).where(~F.exists("seen", lambda t: t["told"])))
    rows = spark.createDataFrame(_examples(other, alike), "label double, words array<string>, kept boolean")
    steps = [NGram(n=2, inputCol="words", outputCol="pairs"), HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="word_counts"),
             HashingTF(numFeatures=FEATURES, inputCol="pairs", outputCol="pair_counts"),
             VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features")]
    model = Pipeline(stages=[*steps, LogisticRegression(regParam=0.001, maxIter=30, family="multinomial")]).fit(rows.where("NOT kept").coalesce(4))
    kept = model.transform(rows.where("kept")).select("label", vector_to_array("probability").alias("odds")).collect()
    sure = _threshold(np.array([r["odds"] for r in kept]), np.array([r["label"] for r in kept]))
    model.stages[-1].setThresholds([1 - sure] + [sure] * (len(CLASSES) - 1))
    return model


def find_licenses(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Licence notices in every whole text, one row per line and family.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    line (from 0), family, probability, notice (the template most like the
    text) and shared (the share of its words found). Ties go to the notice
    that sorts last. Null and empty texts hold none; repeated rows repeat
    theirs. Windows without SHARED of the words of any notice cannot be
    confirmed and are not classified.
    """
    told = model.transform(_like_notices(docs.select("doc_id", "text")))
    family = F.element_at(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int") + 1)
    best = F.array_max(F.transform(F.filter("seen", lambda t: t["family"] == F.col("family")), lambda t: F.struct(t["shared"], t["notice"])))
    found = (told.withColumn("family", family).where(F.col("family") != NONE).withColumn("best", best).where("best IS NOT NULL")
             .withColumn("probability", F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)))
    top = F.max(F.struct("best.shared", "best.notice", "probability")).alias("top")
    return found.groupBy("row", "doc_id", "line", "family").agg(top).select(
        "doc_id", "line", "family", "top.probability", "top.notice", "top.shared")
