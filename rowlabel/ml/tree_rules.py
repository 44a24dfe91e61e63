"""Turn a fitted decision tree into labelling rules that people can read."""

from __future__ import annotations

import math
from typing import Mapping, Sequence

from pyspark.sql import SparkSession

from ..operators.rules import sql_literal
from ..specs import Rule
from .features import OneHot
from .models import node_table


def _condition(column: str, above: float, up_to: float, flags: Mapping[str, str]) -> str:
    """SQL text for ``above < column <= up_to``; a null number counts as 0, as in scoring."""
    if column in flags:
        return flags[column] if above >= 0 else f"NOT ({flags[column]})"
    parts = [f"coalesce({column}, 0) > {above!r}"] * (above > -math.inf) + [f"coalesce({column}, 0) <= {up_to!r}"] * (up_to < math.inf)
    return " AND ".join(parts)


def tree_rules(spark: SparkSession, model, features: Sequence[str], encoder: OneHot, labels: Mapping[int, str],
               prefix: str = "tree") -> list[Rule]:
    """One rule per leaf of a decision tree, true for exactly the rows that reach the leaf.

    ``features`` names the model's features in order; flags of the ``encoder`` become conditions
    on its column. Every row, whatever its nulls, meets one rule. A tree has at most
    2^(depth + 1) nodes, and only these are fetched.
    """
    flags = {f"{encoder.column}_{v}": f"{encoder.column} IS NOT DISTINCT FROM {sql_literal(v)}" for v in encoder.categories[1:]}
    nodes = {n["node_id"]: n for n in node_table(spark, model).collect()}
    rules, waiting = [], [(0, {})]
    while waiting:
        node_id, bounds = waiting.pop()
        node = nodes[node_id]
        if node["left"] < 0:
            texts = [_condition(column, *ends, flags) for column, ends in bounds.items()]
            rules.append(Rule(f"{prefix}-{len(rules) + 1:02d}", " AND ".join(texts) or "TRUE", labels[int(node["prediction"])], 0))
            continue
        column, threshold = features[node["fi"]], node["thr"][0]
        above, up_to = bounds.get(column, (-math.inf, math.inf))
        waiting.append((node["right"], {**bounds, column: (max(above, threshold), up_to)}))
        waiting.append((node["left"], {**bounds, column: (above, min(up_to, threshold))}))
    return rules
