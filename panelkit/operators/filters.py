"""Row filters: ranges, allow and deny lists, snapshots and quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; a null bound is open."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.filter(cond)


def keep_members(df: DataFrame, col: str, members: Sequence | DataFrame,
                 member_col: str | None = None) -> DataFrame:
    """Allow-list: keep rows whose ``col`` is a member; null keys drop.

    ``members`` is a literal list or a one-column table (joined as a semi join).
    """
    if isinstance(members, DataFrame):
        other = members.select(F.col(member_col or members.columns[0]).alias("__member"))
        other = other.distinct()
        return df.join(other, F.col(col) == F.col("__member"), "left_semi")
    return df.filter(F.col(col).isin(list(members)))


def drop_members(df: DataFrame, col: str, members: Sequence | DataFrame,
                 member_col: str | None = None) -> DataFrame:
    """Deny-list: drop rows whose ``col`` is a member; null keys stay."""
    if isinstance(members, DataFrame):
        other = members.select(F.col(member_col or members.columns[0]).alias("__member"))
        other = other.distinct()
        return df.join(other, F.col(col) == F.col("__member"), "left_anti")
    return df.filter(~F.coalesce(F.col(col).isin(list(members)), F.lit(False)))


def select_snapshot(df: DataFrame, equals: Mapping[str, object]) -> DataFrame:
    """Keep rows matching every ``column == value`` pair."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def exclude_by_rules(df: DataFrame, rules: DataFrame | None, entity: str = "state",
                     period: str = "year", rule_entity: str = "state",
                     rule_from: str = "year_from", rule_to: str = "year_to") -> DataFrame:
    """Remove rows matched by any quality rule ``(entity, from, to)``.

    A null bound is open, so a rule with both bounds null removes the whole
    entity. A rule with a null entity matches nothing; a row with a null
    period is removed only by a whole-entity rule. ``rules=None`` switches the
    filter off.
    """
    if rules is None:
        return df
    r = rules.select(F.col(rule_entity).alias("__r_entity"),
                     F.col(rule_from).alias("__r_from"),
                     F.col(rule_to).alias("__r_to"))
    p = F.col(period)
    cond = ((F.col(entity) == F.col("__r_entity"))
            & (F.col("__r_from").isNull() | (p >= F.col("__r_from")))
            & (F.col("__r_to").isNull() | (p <= F.col("__r_to"))))
    return df.join(r, cond, "left_anti")


def nullify_where(df: DataFrame, col: str, cond: Column) -> DataFrame:
    """Blank ``col`` where ``cond`` holds; the row stays."""
    return df.withColumn(col, F.when(~F.coalesce(cond, F.lit(False)), F.col(col)))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any listed column (a double NaN counts as missing)."""
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        ok = c.isNotNull() & ~F.isnan(c) if dtype in ("double", "float") else c.isNotNull()
        cond = cond & ok
    return df.filter(cond)


def filter_records(df: DataFrame, record_type: str, codes: Sequence[str], type_col: str = "record_type",
                   code_col: str = "code") -> DataFrame:
    """Records of one ``record_type`` whose ``code_col`` is one of ``codes``.

    Placed right after a scan, the conditions run before any costly column
    of the same rows is computed.
    """
    return df.filter((F.col(type_col) == record_type) & F.col(code_col).isin(*codes))
