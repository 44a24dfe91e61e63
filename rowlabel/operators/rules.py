"""Rule labelling: prioritised SQL conditions that set a label column.

Semantics (``resolution='last_match'``, the default):

* the label starts as the default (``'Unclassified'``), replacing any value;
* rules apply in descending priority (missing = 0); ties keep declaration
  order (``tie_break='declared'``) or ascending rule id (``'rule_id'``, for
  rules read from a table, which has no order);
* each rule whose condition is true overwrites the label, so the last
  matching rule wins; a NULL condition result is no match and no row is dropped;
* a rule whose condition reads the label column sees the label left by the
  rules before it;
* a rule whose condition is missing, blank, unparsable or unresolvable is
  skipped and reported (``strict=True`` raises instead).

``resolution='first_match'`` makes the highest-priority matching rule win
(the first declared among equal priorities).

Plan shape: all rules between two label-reading rules fold into one flat
``CASE WHEN`` (the latest rule's branch first). Hundreds of rules stay one
projection inside whole-stage code generation, with no shuffle unless a rule
itself holds a window or subquery.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
import math
import re
from decimal import Decimal
from dataclasses import dataclass, field
from typing import Iterable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..specs import DEFAULT_LABEL, LABEL_COLUMN, NamedCondition, Operator, Rule
from .rollup import with_group_stats

log = logging.getLogger("rowlabel.rules")

MATCH_PREFIX = "__match_"
WINNER_COLUMN = "__winner_rule"


@dataclass(frozen=True)
class RuleCheck:
    """Outcome of analysing one rule against a frame's columns."""

    rule: Rule
    valid: bool
    reads_label: bool = False
    reason: str | None = None


@dataclass
class Labelled:
    """A labelled frame plus what happened to each rule and condition."""

    frame: DataFrame
    applied: list[Rule] = field(default_factory=list)
    skipped: list[tuple[str, str]] = field(default_factory=list)
    skipped_conditions: list[tuple[str, str]] = field(default_factory=list)
    reads_label: set[str] = field(default_factory=set)

    @property
    def skipped_ids(self) -> list[str]:
        return [r for r, _ in self.skipped]


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python value (strings quoted and escaped)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float) and not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def operator_sql(op: Operator) -> str:
    """SQL text of one structured operator: strict bounds unless inclusive."""
    parts = []
    if op.min is not None:
        parts.append(f"{_ident(op.column)} {'>=' if op.inclusive else '>'} {sql_literal(op.min)}")
    if op.max is not None:
        parts.append(f"{_ident(op.column)} {'<=' if op.inclusive else '<'} {sql_literal(op.max)}")
    return " AND ".join(parts) if parts else "TRUE"


def rule_sql(rule: Rule) -> str:
    """A rule's condition as SQL text: its own text, else its ANDed operators."""
    if rule.condition is not None and str(rule.condition).strip():
        return str(rule.condition)
    if rule.operators:
        return " AND ".join(f"({operator_sql(op)})" for op in rule.operators)
    raise ValueError("rule has no condition")


def _wrap(sql: str) -> str:
    # own lines, so a trailing line comment in the rule text ends with it
    return f"(\n{sql}\n)"


def rule_condition(rule: Rule) -> Column:
    """The boolean Column of a rule."""
    return F.expr(rule_sql(rule))


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _short(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def _probe_sql(sql: str, i: int) -> str:
    return f"CASE WHEN {_wrap(sql)} THEN TRUE END AS `__probe_{i}`"


@contextmanager
def _quiet_probes():
    # failed probe analyses are expected outcomes, not errors worth logging
    logger = logging.getLogger("SQLQueryContextLogger")
    level = logger.level
    logger.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        logger.setLevel(level)


def _all_analyse(probe: DataFrame, items: Sequence[tuple[int, str]]) -> bool:
    # selectExpr('*', CASE WHEN ...) rejects aggregates (which a bare select
    # would accept, collapsing rows) and non-boolean conditions, and sees only
    # the probe's columns; all conditions are analysed in one projection
    try:
        with _quiet_probes():
            probe.selectExpr("*", *[_probe_sql(sql, i) for i, sql in items])
        return True
    except PySparkException:
        return False


def _passing(probe: DataFrame, items: list[tuple[int, str]]) -> set[int]:
    """Indexes of the conditions that analyse on ``probe``.

    Whole groups are analysed in one projection and split in halves only when
    they fail, so n valid rules cost one analysis and k invalid ones about
    k log n analyses.
    """
    if not items:
        return set()
    if _all_analyse(probe, items):
        return {i for i, _ in items}
    if len(items) == 1:
        return set()
    mid = len(items) // 2
    return _passing(probe, items[:mid]) | _passing(probe, items[mid:])


def check_rules(df: DataFrame, rules: Iterable[Rule], label_col: str = LABEL_COLUMN,
                extra_columns: Sequence[str] = ()) -> list[RuleCheck]:
    """Analyse each rule against the columns of ``df`` (plus boolean
    ``extra_columns`` such as named conditions) without reading any data.

    Each condition is parsed on its own first, so text that parses only
    inside a larger expression is rejected. A rule that resolves only once the
    label column exists is valid and marked ``reads_label``.
    """
    spark = df.sparkSession
    rules = list(rules)
    base_fields = [f for f in df.schema.fields if f.name != label_col]
    base_fields += [StructField(c, BooleanType(), True) for c in extra_columns
                    if c not in {f.name for f in base_fields}]
    plain = _empty(spark, StructType(base_fields))
    with_label = _empty(spark, StructType(base_fields + [StructField(label_col, StringType(), True)]))
    texts: dict[int, str] = {}
    errors: dict[int, str] = {}
    for i, rule in enumerate(rules):
        try:
            sql = rule_sql(rule)
            with _quiet_probes():
                F.expr(sql)
            texts[i] = sql
        except (ValueError, PySparkException) as exc:
            errors[i] = _short(exc)
    plain_ok = _passing(plain, sorted(texts.items()))
    label_ok = _passing(with_label, [(i, t) for i, t in sorted(texts.items()) if i not in plain_ok])
    out = []
    for i, rule in enumerate(rules):
        if i in plain_ok:
            out.append(RuleCheck(rule, True, False))
        elif i in label_ok:
            out.append(RuleCheck(rule, True, True))
        elif i in errors:
            out.append(RuleCheck(rule, False, False, errors[i]))
        else:
            try:
                with _quiet_probes():
                    plain.selectExpr("*", _probe_sql(texts[i], i))
                reason = "does not analyse"
            except PySparkException as exc:
                reason = _short(exc)
            out.append(RuleCheck(rule, False, False, reason))
    return out


def application_order(rules: Sequence[Rule], resolution: str = "last_match",
                      tie_break: str = "declared") -> list[Rule]:
    """Rules in the order they overwrite the label (the last applied wins).

    ``last_match``: descending priority, ties by declaration or rule id.
    ``first_match``: the reverse, so the highest priority (first declared
    among ties) is applied last and wins.
    """
    if tie_break not in ("declared", "rule_id"):
        raise ValueError(f"tie_break must be 'declared' or 'rule_id', not {tie_break!r}")
    indexed = list(enumerate(rules))

    def key(item: tuple[int, Rule]):
        i, r = item
        return (-(r.priority or 0), r.rule_id if tie_break == "rule_id" else "", i)

    ordered = [r for _, r in sorted(indexed, key=key)]
    if resolution == "last_match":
        return ordered
    if resolution == "first_match":
        return list(reversed(ordered))
    raise ValueError(f"resolution must be 'last_match' or 'first_match', not {resolution!r}")


def check_conditions(df: DataFrame, conditions: Iterable[NamedCondition],
                     label_col: str = LABEL_COLUMN) -> list[tuple[NamedCondition, bool, str | None]]:
    """Analyse named conditions against the columns of ``df`` alone: they may not
    read the label or each other, and an id equal to a column name is invalid."""
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name != label_col]
    names = {f.name.lower() for f in fields}
    probe = _empty(spark, StructType(fields))
    out = []
    for c in conditions:
        if c.condition_id.lower() in names:
            out.append((c, False, f"condition id {c.condition_id!r} equals a column name"))
            continue
        if not c.expr or not c.expr.strip():
            out.append((c, False, "empty condition"))
            continue
        try:
            with _quiet_probes():
                F.expr(c.expr)
                probe.selectExpr("*", _probe_sql(c.expr, 0))
            out.append((c, True, None))
        except PySparkException as exc:
            out.append((c, False, _short(exc)))
    return out


def add_named_conditions(df: DataFrame, conditions: Iterable[NamedCondition], strict: bool = False,
                         label_col: str = LABEL_COLUMN) -> tuple[DataFrame, list[str], list[tuple[str, str]]]:
    """Evaluate named conditions as boolean columns (three-valued) named by id.

    Returns the frame, the ids added and the ``(id, reason)`` pairs skipped.
    With ``strict=True`` an invalid condition (including an id that equals an
    existing column) raises ``ValueError``.
    """
    conditions = list(conditions)
    ids = [c.condition_id for c in conditions]
    if len(set(ids)) != len(ids):
        raise ValueError(f"condition ids must be unique within a scenario: {ids}")
    added, skipped, cols = [], [], {}
    for c, ok, reason in check_conditions(df, conditions, label_col):
        if not ok:
            if strict:
                raise ValueError(f"condition {c.condition_id!r} is invalid: {reason}")
            log.warning("skipping condition %s: %s", c.condition_id, reason)
            skipped.append((c.condition_id, reason or "invalid"))
            continue
        cols[c.condition_id] = F.expr(c.expr).cast("boolean")
        added.append(c.condition_id)
    return (df.withColumns(cols) if cols else df), added, skipped


def _label_sql(rule: Rule, default: str) -> str:
    return sql_literal(str(rule.classification if rule.classification is not None else default))


def _segments(order: Sequence[Rule], reads_label: set[str]) -> list[list[Rule]]:
    """Split the application order before every rule that reads the label."""
    segs: list[list[Rule]] = []
    for r in order:
        if not segs or (r.rule_id in reads_label and segs[-1]):
            segs.append([])
        segs[-1].append(r)
    return segs


_GROUP_AGGREGATE = re.compile(r"\b((?:avg|sum|min|max|count)\s*\([^()]*\))\s*over\s*\(\s*partition\s+by\s+(\w+(?:\s*,\s*\w+)*)\s*\)", re.IGNORECASE)


def _without_group_windows(frame: DataFrame, texts: dict[int, str], label_col: str) -> tuple[DataFrame, dict[int, str], list[str]]:
    """Take aggregates over whole groups out of rule texts.

    A window puts each group in one task. ``avg(x) OVER (PARTITION BY g)`` becomes a column that
    a grouped aggregation adds, with the same values. Other windows, and aggregates of the label,
    stay as they are. Returns the frame, the new texts and the names of the added columns.
    """
    names: dict[tuple[str, str], str] = {}
    plain = frame.drop(label_col)

    def column(found: re.Match) -> str:
        aggregate, keys = found.group(1), re.sub(r"\s", "", found.group(2))
        if (aggregate, keys) not in names:
            try:
                with _quiet_probes():
                    plain.groupBy(*keys.split(",")).agg(F.expr(aggregate))
            except PySparkException:
                return found.group(0)
        return f"`{names.setdefault((aggregate, keys), f'__group_stat_{len(names)}')}`"

    texts = {i: _GROUP_AGGREGATE.sub(column, text) for i, text in texts.items()}
    for keys in dict.fromkeys(keys for _, keys in names):
        frame = with_group_stats(frame, keys.split(","), {name: F.expr(a) for (a, k), name in names.items() if k == keys})
    return frame, texts, list(names.values())


def apply_rules(df: DataFrame, rules: Sequence[Rule], conditions: Sequence[NamedCondition] = (),
                label_col: str = LABEL_COLUMN, default: str = DEFAULT_LABEL,
                resolution: str = "last_match", tie_break: str = "declared", strict: bool = False,
                reset: bool = True, keep_conditions: bool = False, trace: bool = False) -> Labelled:
    """Label ``df`` with prioritised rules; see the module docstring.

    ``reset=False`` keeps an existing label column as the starting label.
    ``trace=True`` also keeps, per applied rule, a boolean match column
    (``__match_<i>``, the condition as that rule saw it, NULL as false) and the
    id of the winning rule (``__winner_rule``); :func:`match_column` names them.
    """
    frame, added, skipped_conds = add_named_conditions(df, conditions, strict, label_col)
    checks = check_rules(frame.drop(*added) if added else frame, rules, label_col, added)
    skipped = []
    for c in checks:
        if not c.valid:
            if strict:
                raise ValueError(f"rule {c.rule.rule_id!r} is invalid: {c.reason}")
            log.warning("skipping rule %s: %s", c.rule.rule_id, c.reason)
            skipped.append((c.rule.rule_id, c.reason or "invalid"))
    valid = [c.rule for c in checks if c.valid]
    reads = {c.rule.rule_id for c in checks if c.valid and c.reads_label}
    order = application_order(valid, resolution, tie_break)
    frame, texts, group_stats = _without_group_windows(frame, {id(r): rule_sql(r) for r in order}, label_col)
    if reset or label_col not in frame.columns:
        frame = frame.withColumn(label_col, F.lit(default).cast("string"))
    idx = {id(r): i for i, r in enumerate(order)}
    for seg in _segments(order, reads):
        if trace:
            frame = frame.withColumns({match_column(idx[id(r)]): F.expr(f"coalesce({_wrap(texts[id(r)])}, FALSE)")
                                       for r in seg})
            conds = [(f"`{match_column(idx[id(r)])}`", r) for r in seg]
        else:
            conds = [(_wrap(texts[id(r)]), r) for r in seg]
        if conds:
            frame = frame.withColumn(label_col, _fold(conds, default, label_col))
    if trace:
        branches = "".join(f"\nWHEN `{match_column(idx[id(r)])}` THEN {sql_literal(r.rule_id)}"
                           for r in reversed(order))
        winner = F.expr(f"CASE{branches}\nEND") if order else F.lit(None).cast("string")
        frame = frame.withColumn(WINNER_COLUMN, winner)
    frame = frame.drop(*group_stats)
    if added and not keep_conditions:
        frame = frame.drop(*added)
    return Labelled(frame, order, skipped, skipped_conds, reads)


#: branches per CASE; longer folds are split so each piece compiles to its own
#: method instead of one oversized generated method
CASE_CHUNK = 16


def _fold(conds: Sequence[tuple[str, Rule]], default: str, label_col: str) -> Column:
    """The label after applying ``conds`` (SQL text) in order; the last true wins.

    Each chunk of rules becomes one ``CASE`` (latest rule first) parsed from
    one SQL string, so building it costs a few calls however many rules there
    are. Chunks are joined by ``coalesce``, later chunks first: the first chunk
    with a true branch decides, exactly as one long ``CASE`` would.
    """
    pieces = []
    for start in range(0, len(conds), CASE_CHUNK):
        chunk = conds[start:start + CASE_CHUNK]
        branches = "".join(f"\nWHEN {cond} THEN {_label_sql(r, default)}" for cond, r in reversed(chunk))
        pieces.append(f"CASE{branches}\nEND")
    current = f"`{label_col}`"
    if len(pieces) == 1:
        return F.expr(pieces[0][:-len("END")] + f"ELSE {current} END")
    return F.coalesce(*[F.expr(p) for p in reversed(pieces)], F.col(label_col))


def match_column(i: int) -> str:
    """Name of the trace column of the ``i``-th applied rule."""
    return f"{MATCH_PREFIX}{i}"


def classify_default(df: DataFrame, label_col: str = LABEL_COLUMN, default: str = DEFAULT_LABEL) -> DataFrame:
    """Give every row the default label, replacing any existing one."""
    return df.withColumn(label_col, F.lit(default).cast("string"))


def classify_rule(df: DataFrame, condition: str, label: str, label_col: str = LABEL_COLUMN,
                  default: str = DEFAULT_LABEL) -> DataFrame:
    """Set ``label`` where ``condition`` is true; keep the existing label elsewhere
    (a missing label column starts as the default)."""
    if label_col not in df.columns:
        df = classify_default(df, label_col, default)
    return df.withColumn(label_col, F.when(F.expr(condition), F.lit(label)).otherwise(F.col(label_col)))


def rule_outputs(traced: Labelled, columns_of: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """For each applied rule that lists output columns: its matching rows with
    ``rule_id`` and those columns, in order. ``traced`` must come from
    ``apply_rules(..., trace=True)`` so each rule is matched as it saw the label."""
    out = {}
    for i, r in enumerate(traced.applied):
        cols = (columns_of or {}).get(r.rule_id, r.output_columns)
        if not cols:
            continue
        out[r.rule_id] = traced.frame.where(F.col(match_column(i))).select(
            F.lit(r.rule_id).alias("rule_id"), *[F.col(c) for c in cols])
    return out
