"""Integrity rules as DataFrames of violations.

Parquet tables carry no constraints, so keys, required columns, foreign keys
and value ranges are checked by these operators before a table is published.
Each returns the violating rows (empty when the rule holds).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """A load or merge found data that breaks a warehouse rule."""


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n_rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[str] | str,
                      parent_on: list[str] | str | None = None) -> DataFrame:
    """Non-null child key values absent from the parent, with their child row count ``n_rows``.

    Child keys are counted before the anti-join, so each task sends one row
    per key instead of every child row: a fact table's hot key (one book with
    a third of all ratings) is reduced map-side, and the join moves at most
    one row per distinct key.
    """
    child_keys = [on] if isinstance(on, str) else list(on)
    parent_keys = child_keys if parent_on is None else ([parent_on] if isinstance(parent_on, str) else list(parent_on))
    p = parent.select(*[F.col(pk).alias(ck) for pk, ck in zip(parent_keys, child_keys)]).distinct()
    c = child.select(*child_keys)
    for k in child_keys:
        c = c.where(F.col(k).isNotNull())
    counted = c.groupBy(*child_keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(p, child_keys, "left_anti")


def check_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose non-null ``col`` lies outside ``lo``..``hi`` inclusive."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.between(lo, hi))


@dataclass
class Rule:
    """A named rule: its violations must be empty."""

    name: str
    violations: DataFrame


def enforce(rules: list[Rule]) -> None:
    """Raise ``IntegrityError`` naming every rule that has a violation.

    All rules are probed in one job: each contributes at most one row naming
    itself, and only those few rows reach the driver.
    """
    if not rules:
        return
    probes = [r.violations.limit(1).select(F.lit(r.name).alias("rule")) for r in rules]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    broken = sorted({row.rule for row in union.collect()})
    if broken:
        raise IntegrityError("rule(s) broken: " + ", ".join(broken))
