"""Allow or block URLs by pattern rules, each indexed by its rarest word.

A rule can only fit a URL that holds all of its literal words. Every rule is
filed under the one that fewest URLs hold; the words of a URL fetch the rules
filed under them, and only these run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[a-z0-9]+")
_PARTS = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and the paths that start so.

    ``place`` is host and path in one, like ``example.com/shop/``. A place that
    starts with ``*`` fits hosts that hold the rest as a whole word, like ``*pills``.
    """
    verdict: str
    place: str

    def pattern(self) -> re.Pattern:
        if self.place.startswith("*"):
            return re.compile(rf"(?:[^/]*[^a-z0-9/])?{re.escape(self.place[1:])}(?![a-z0-9])", re.DOTALL)
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.place)}", re.DOTALL)

    def words(self) -> set[str]:
        """Words that any fitting URL holds as a whole; the last may be cut short."""
        text = self.place.lower() + " " * self.place.startswith("*")
        return {m[0] for m in _WORD.finditer(text) if m.end() < len(text)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z lower-cased, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = _PARTS.match(rest).groups()
    return host.encode().lower().decode(), path


def _word_counts(urls: DataFrame, words: set[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' words."""
    wanted = urls.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    held = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)")))).alias("word"))
    return {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).join(wanted, "word").collect()}


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], otherwise: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``pages`` needs page_id and url; other columns are ignored. Returns one row
    per row: page_id, host, path, rule (the place of the deciding rule, or null)
    and verdict (``otherwise`` without a rule). Of rules equally long, blocking
    ones come first, then those that sort first; ``*`` rules come after all
    others. A null URL and one without ``://`` have an empty host and path.
    """
    rules = sorted(set(rules), key=lambda r: (r.place.startswith("*"), -len(r.place), r.verdict != "block", r.place))
    counts = _word_counts(pages, {w for r in rules for w in r.words()})
    index = defaultdict(list)
    for rank, rule in enumerate(rules):
        rarest = min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=None)
        index[rarest].append((rank, rule))
    shared = pages.sparkSession.sparkContext.broadcast(dict(index))

    def judge(urls: pa.Array) -> pa.Array:
        filed = {word: [(rank, rule, rule.pattern()) for rank, rule in held] for word, held in shared.value.items()}
        out = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            words = {None, *_WORD.findall((host + path).lower())}
            for _, rule, pattern in sorted((x for w in words for x in filed.get(w, ())), key=lambda x: x[0]):
                if pattern.match(host + path):
                    out.append((host, path, rule.place, rule.verdict))
                    break
            else:
                out.append((host, path, None, otherwise))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*out)] if out else [pa.array([], pa.string())] * 4,
                                          ["host", "path", "rule", "verdict"])

    verdict = F.arrow_udf(judge, "struct<host:string,path:string,rule:string,verdict:string>")
    return pages.select("page_id", verdict("url").alias("judged")).select("page_id", "judged.*")
