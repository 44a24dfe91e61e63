"""Readers: Parquet and CSV files, catalog tables, and a registry of named sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

KINDS = ("file", "table", "frame")


def read_if_there(reader, path: str) -> DataFrame | None:
    """Load ``path`` with a DataFrameReader, or None when nothing exists there.

    Any other failure is raised: a store that cannot be read just now must
    never pass for an empty one.
    """
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet with its stored schema (or a declared one)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = True,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header line; types are inferred unless a schema is given.

    Inference costs an extra pass over the files; production jobs should pass
    the schema. ``multi_line=True`` allows quoted values with line breaks but
    makes every file one task, so it is off by default.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view; an unknown name raises naming the table."""
    return spark.table(name)


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file by its suffix: ``.parquet`` or ``.csv``; anything else is an error."""
    p = path.rstrip("/").lower()
    if p.endswith(".parquet"):
        return scan_parquet(spark, path)
    if p.endswith(".csv"):
        return scan_csv(spark, path)
    raise ValueError(f"unsupported file suffix in {path!r}: expected .parquet or .csv")


@dataclass(frozen=True)
class Source:
    """``name`` bound to a file path, a catalog table name, or an existing frame."""

    name: str
    kind: str
    location: object

    @classmethod
    def of(cls, item: "Source | Sequence | Mapping") -> "Source":
        if isinstance(item, Source):
            return item
        if isinstance(item, Mapping):
            name = item["name"]
            if "frame" in item:
                return cls(name, "frame", item["frame"])
            if "table" in item:
                return cls(name, "table", item["table"])
            return cls(name, item.get("kind") or item.get("ftype") or "file", item.get("path") or item.get("location"))
        name, kind, location = item
        return cls(name, kind, location)


def validate_sources(sources: Iterable[Source]) -> list[Source]:
    """Check names, kinds and file suffixes before anything is read."""
    out, seen = [], set()
    for s in sources:
        if s.name in seen:
            raise ValueError(f"duplicate source name {s.name!r}")
        seen.add(s.name)
        if s.kind not in KINDS:
            raise ValueError(f"unknown source kind {s.kind!r} for {s.name!r}; expected one of {KINDS}")
        if s.kind == "file":
            p = str(s.location).rstrip("/").lower()
            if not (p.endswith(".parquet") or p.endswith(".csv")):
                raise ValueError(f"unsupported file suffix for {s.name!r}: {s.location!r}")
        if s.kind == "frame" and not isinstance(s.location, DataFrame):
            raise ValueError(f"source {s.name!r} of kind frame needs a DataFrame")
        out.append(s)
    return out


def bind_sources(spark: SparkSession, sources: Iterable[Source | Sequence | Mapping],
                 register_views: bool = False) -> dict[str, DataFrame]:
    """Bind names to frames for later joins by name; all checks run first.

    Every frame is aliased by its name, so ``name.column`` resolves in join
    conditions and rules. With ``register_views=True`` each is also a session
    temporary view, so rule text can name it in a subquery.
    """
    checked = validate_sources(Source.of(s) for s in sources)
    out = {}
    for s in checked:
        if s.kind == "file":
            df = scan_file(spark, str(s.location))
        elif s.kind == "table":
            df = scan_table(spark, str(s.location))
        else:
            df = s.location
        df = df.alias(s.name)
        if register_views:
            df.createOrReplaceTempView(s.name)
        out[s.name] = df
    return out
