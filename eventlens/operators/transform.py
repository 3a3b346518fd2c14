"""Row-wise transforms: projections, computed columns, rule routing and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_columns(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Add columns from expressions (SQL strings are parsed with ``F.expr``)."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def route_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], route: str = "route") -> DataFrame:
    """Tag each row with the name of the first rule whose predicate holds; drop unmatched rows.

    Each kept row lands in exactly one route. A null predicate counts as false.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    expr = None
    for name, pred in rules:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(route, expr).where(F.col(route).isNotNull())


def split_two_way(df: DataFrame, pred: Column, yes: str, no: str, route: str = "side") -> DataFrame:
    """Tag every row with ``yes`` or ``no``; a null predicate goes to ``no``."""
    return df.withColumn(route, F.when(F.coalesce(pred, F.lit(False)), F.lit(yes)).otherwise(F.lit(no)))


def outputs_by_route(df: DataFrame, routes: Sequence[str], route: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route name (filters over the same plan)."""
    return {r: df.where(F.col(route) == F.lit(r)) for r in routes}
