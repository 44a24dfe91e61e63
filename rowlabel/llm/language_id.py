"""Tell the language of texts by how well each language's writing compresses them.

For each language, snippets of labelled texts form a raw-content dictionary for
zstandard. A text gets the language whose dictionary encodes it in the fewest
bytes, and is rejected when the next language comes close.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowlabel.llm.words import slices

SNIPPETS = 600
SNIPPET_CHARS = 160
LEVEL = 6
PIECE = 1500
TURNS = 8
CLEAR = 0.1
REJECT_BELOW = 0.05

_OTHER = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """The words of a text in lower case; empty if it has no letter, only signs such as fractions."""
    found = _OTHER.sub(" ", text.lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of at most SNIPPETS * SNIPPET_CHARS characters per language.

    ``labelled`` needs doc_id, text and lang. The texts are drawn by a hash of
    doc_id, and a snippet may lie anywhere in its text. Rows without text or
    language are left out. This bounded sample is all that is learned from.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1))).cast("int") + 1
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "snippet"))
    rows = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", "doc_id", F.substr("text", place, F.lit(SNIPPET_CHARS)).alias("snippet"))
            .withColumn("drawn", drawn).where(F.col("drawn") <= SNIPPETS)
            .groupBy("lang").agg(F.sort_array(F.collect_list("snippet")).alias("snippets")).collect())
    samples = {r["lang"]: "\n".join(map(_letters, r["snippets"])).encode() for r in rows}
    return {lang: text for lang, text in sorted(samples.items()) if len(text) >= 8}


class Languages:
    """One encoder for each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.encoders = {}
        for lang, text in samples.items():
            held = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            self.encoders[lang] = zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_checksum=False,
                                                           write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: 1 if the next language needs
        CLEAR more bytes, in proportion below. ``und`` and 0 without a letter."""
        data = _letters(text or "").encode()
        if not data or not self.encoders:
            return "und", 0.0
        if len(data) > PIECE:
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        else:  # one size in whole bytes is too coarse for a short text: encode it from several places
            pieces = [data[i:] + b" " + data[:i] for i in range(0, len(data), max(1, -(-len(data) // TURNS)))]
        sizes = sorted((sum(len(e.compress(p)) for p in pieces), lang) for lang, e in self.encoders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], min(1.0, (sizes[1][0] - sizes[0][0]) / sizes[0][0] / CLEAR)


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per row: doc_id, lang_pred, score and accepted (the score reaches
    REJECT_BELOW). Null texts and texts without a letter are ``und`` with score
    0; equal sizes go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches):
        languages = Languages(shared.value)
        for batch in slices(batches):
            langs, scores = zip(*map(languages.predict, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
            .withColumn("accepted", F.col("score") >= REJECT_BELOW))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is told clearly, with all their columns.

    Learns from the rows that carry a lang. Documents whose text is null, has no
    letter or fits two languages alike go; rows without an id cannot be judged
    and stay. With no labelled row there is nothing to learn and all rows stay.
    """
    samples = language_samples(docs)
    if not samples:
        return docs
    rejected = identify_languages(docs, samples).where("NOT accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
