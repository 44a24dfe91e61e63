"""Small frozen specs for the declarative parts: rules, conditions, joins, jobs.

Every spec is built from the plain dicts that a YAML/JSON configuration or a
definition table yields, via ``from_dict``. Nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Mapping, Sequence

DEFAULT_LABEL = "Unclassified"
LABEL_COLUMN = "classification"


@dataclass(frozen=True)
class Operator:
    """A structured bound predicate: ``{type: range|count, column, min, max}``.

    Bounds are strict unless ``inclusive`` is true; an absent bound is no bound.
    ``count`` reads an existing count column; it does not aggregate.
    """

    type: str
    column: str
    min: Any = None
    max: Any = None
    inclusive: bool = False

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "Operator":
        kind = str(d.get("type", "")).lower()
        if kind not in ("range", "count"):
            raise ValueError(f"unknown operator type {d.get('type')!r}; expected range or count")
        if not d.get("column"):
            raise ValueError("operator needs a column")
        return cls(kind, d["column"], d.get("min"), d.get("max"), bool(d.get("inclusive", False)))


@dataclass(frozen=True)
class Rule:
    """One labelling rule: rows where ``condition`` is true get ``classification``.

    ``condition`` is Spark SQL boolean text. When it is absent, ``operators``
    (ANDed) stand in for it. A missing ``classification`` means the default
    label; a missing ``priority`` means 0.
    """

    rule_id: str
    condition: str | None = None
    classification: str | None = None
    priority: int | None = None
    name: str | None = None
    output_columns: tuple[str, ...] | None = None
    operators: tuple[Operator, ...] = ()

    @classmethod
    def from_dict(cls, d: Mapping[str, Any], index: int = 0) -> "Rule":
        outs = d.get("output_columns")
        ops = tuple(Operator.from_dict(o) for o in (d.get("operators") or ()))
        prio = d.get("priority")
        return cls(
            rule_id=str(d.get("rule_id") or d.get("name") or f"rule_{index}"),
            condition=d.get("condition"),
            classification=d.get("classification"),
            priority=None if prio is None else int(prio),
            name=d.get("name"),
            output_columns=None if outs is None else tuple(outs),
            operators=ops,
        )


@dataclass(frozen=True)
class NamedCondition:
    """A reusable predicate, evaluated as a boolean column named ``condition_id``."""

    condition_id: str
    expr: str
    name: str | None = None

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "NamedCondition":
        return cls(str(d["condition_id"]), d.get("condition_expr") or d.get("expr") or "",
                   d.get("name"))


@dataclass(frozen=True)
class JoinStep:
    """One step of a dataset: join ``table`` with SQL ``conditions`` (ANDed) by ``how``."""

    table: str
    conditions: tuple[str, ...]
    how: str = "left"

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "JoinStep":
        return cls(d["table"], tuple(d.get("conditions") or ()), d.get("type") or "left")


@dataclass(frozen=True)
class DatasetSpec:
    """``{base_table, tables: [{name, path? or table?}], joins: [{table, conditions, type}]}``.

    A table is read from its path, by its name in the catalog if ``table`` gives one (or if its
    ``ftype`` is ``table``), else from the data folder.
    """

    name: str
    base_table: str
    tables: tuple[str, ...]
    joins: tuple[JoinStep, ...] = ()
    paths: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, name: str, d: Mapping[str, Any]) -> "DatasetSpec":
        tables, paths, catalog = [], {}, {}
        for t in d.get("tables") or ():
            if isinstance(t, str):
                tables.append(t)
            else:
                tables.append(t["name"])
                if t.get("table") or t.get("ftype") == "table":
                    catalog[t["name"]] = t.get("table") or t.get("path") or t["name"]
                elif t.get("path"):
                    paths[t["name"]] = t["path"]
        return cls(name, d.get("base_table") or (tables[0] if tables else ""), tuple(tables),
                   tuple(JoinStep.from_dict(j) for j in d.get("joins") or ()), paths, catalog)


@dataclass(frozen=True)
class OutputSpec:
    """Where and how a scenario writes: save mode, format and kept columns."""

    mode: str = "overwrite"
    format: str = "parquet"
    columns: tuple[str, ...] | None = None
    path: str | None = None

    @classmethod
    def from_dict(cls, d: Mapping[str, Any] | None) -> "OutputSpec":
        d = d or {}
        cols = d.get("columns")
        return cls(d.get("mode") or "overwrite", d.get("format") or "parquet",
                   None if cols is None else tuple(cols), d.get("path"))


@dataclass(frozen=True)
class ScenarioSpec:
    """A named labelling run: a dataset, its rules and conditions, and an output."""

    name: str
    dataset: str
    output: OutputSpec = OutputSpec()
    rules: tuple[Rule, ...] = ()
    conditions: tuple[NamedCondition, ...] = ()

    @classmethod
    def from_dict(cls, name: str, d: Mapping[str, Any]) -> "ScenarioSpec":
        rules = tuple(Rule.from_dict(r, i) for i, r in enumerate(d.get("rules") or ()))
        conds = tuple(NamedCondition.from_dict(c) for c in d.get("conditions") or ())
        return cls(name, d.get("dataset") or "", OutputSpec.from_dict(d.get("output")), rules, conds)


@dataclass(frozen=True)
class EtlJobSpec:
    """A snapshot ETL job given as parallel lists, one entry per table.

    ``filter_conditions[i]`` is a ``{column: value}`` conjunction applied to
    table ``i`` before any join; ``join_conditions[k]`` is a SQL text, or a list of
    ``[left, op, right]`` triples and SQL texts, for step ``k``; ``join_type`` is a scalar or
    one type per step (with one per table, the first is ignored). ``columns_alias`` is a list of
    names for ``selected_columns``, or a mapping from column to name that does without them.
    ``kinds[i]`` (key ``ftype``) tells where table ``i`` is: ``table`` in the catalog, else a file.
    """

    tables: tuple[str, ...]
    aliases: tuple[str, ...]
    filters: tuple[Mapping[str, Any], ...]
    join_conditions: tuple[Step, ...]
    join_types: tuple[str, ...]
    selected_columns: tuple[str, ...]
    columns_alias: tuple[str, ...]
    kinds: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "EtlJobSpec":
        tables = tuple(d["tables"])
        kinds = d.get("ftype") or "file"
        kinds = tuple(kinds for _ in tables) if isinstance(kinds, str) else tuple(kinds)
        if len(kinds) != len(tables) or not set(kinds) <= {"file", "table"}:
            raise ValueError(f"ftype must be 'file' or 'table' for each of {len(tables)} tables, not {kinds}")
        selected, names = d.get("selected_columns") or (), d.get("columns_alias") or ()
        if isinstance(names, Mapping):
            selected, names = names.keys(), names.values()
        aliases = tuple(d.get("table_aliases") or d.get("table_alias") or tables)
        filters = d.get("filter_conditions") or [{} for _ in tables]
        if isinstance(filters, Mapping):
            filters = [filters]
        filters = tuple(dict(f or {}) for f in filters) + tuple({} for _ in range(len(tables) - len(filters)))
        raw_steps = d.get("join_conditions") or []
        steps = _normalise_steps(raw_steps, len(tables) - 1)
        jt = d.get("join_type") or "inner"
        if isinstance(jt, str):
            types = tuple(jt for _ in steps)
        else:
            jt = list(jt)
            if len(jt) == len(tables) and len(tables) > 1:
                jt = jt[1:]
            if len(jt) == 1:
                jt = jt * len(steps)
            types = tuple(jt)
        if len(types) != len(steps):
            raise ValueError(f"join_type has {len(types)} entries for {len(steps)} join steps")
        return cls(tables, aliases, filters, steps, types,
                   tuple(selected), tuple(names), kinds)


_OPERATORS = {"==", "=", "!=", "<>", ">", "<", ">=", "<=", "<=>"}

#: the conditions of one join step: SQL texts and [left, op, right] triples
Step = tuple[str | tuple[str, str, str], ...]


def _normalise_steps(raw: str | Sequence[Any], n_steps: int) -> tuple[Step, ...]:
    """Accept a text or triple, a list of them, or one list of them per step."""
    def is_triple(x: Any) -> bool:
        return (isinstance(x, (list, tuple)) and len(x) == 3 and all(isinstance(v, str) for v in x)
                and x[1].strip() in _OPERATORS)

    if not raw:
        return tuple(() for _ in range(max(n_steps, 0)))
    if isinstance(raw, str):
        raw = [raw]
    if is_triple(raw):
        raw = [[raw]]
    elif all(is_triple(x) for x in raw):
        # a flat list of triples: one per step when counts agree, else one ANDed step
        raw = [[t] for t in raw] if len(raw) == n_steps and n_steps > 1 else [list(raw)]
    out = []
    for step in raw:
        if isinstance(step, str) or is_triple(step):
            step = [step]
        out.append(tuple(t if isinstance(t, str) else tuple(t) for t in step))
    return tuple(out)
