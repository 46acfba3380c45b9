"""Class labels derived from counts and flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_class(upper_a: str, upper_b: str, lower_a: str, lower_b: str,
                  exempt: Column | None = None, supplied: str | Column | None = None,
                  labels: tuple[str, str] = ("Rep", "Dem")) -> Column:
    """Which side controls a two-chamber body.

    In order: a supplied label wins; any missing seat count gives ``unknown``;
    an exempt body gives ``Nonpartisan``; a strict lead for side A in both
    chambers gives ``labels[0]``, for side B ``labels[1]``; anything else is
    ``Split``. ``upper_a`` is side A's seats in the upper chamber, and so on.
    """
    ua, ub, la, lb = (F.col(c) for c in (upper_a, upper_b, lower_a, lower_b))
    any_null = ua.isNull() | ub.isNull() | la.isNull() | lb.isNull()
    rule = F.when(any_null, F.lit("unknown"))
    if exempt is not None:
        rule = rule.when(exempt, F.lit("Nonpartisan"))
    rule = (rule.when((ua > ub) & (la > lb), F.lit(labels[0]))
                .when((ub > ua) & (lb > la), F.lit(labels[1]))
                .otherwise(F.lit("Split")))
    if supplied is not None:
        rule = F.coalesce(_col(supplied), rule)
    return rule


def alignment_class(executive: str | Column, side_a: str | Column, side_b: str | Column) -> Column:
    """Executive (1 = side A, 0 = side B) against a unified legislature.

    ``unknown`` for a missing executive; ``unified_rep`` / ``unified_dem`` when
    the executive's side also holds the legislature; otherwise the divided
    class named by the executive's side.
    """
    g, a, b = _col(executive), _col(side_a), _col(side_b)
    return (F.when(g.isNull(), F.lit("unknown"))
             .when((g == 1) & (a == 1.0), F.lit("unified_rep"))
             .when((g == 0) & (b == 1.0), F.lit("unified_dem"))
             .when(g == 1, F.lit("div_rep_gov"))
             .when(g == 0, F.lit("div_dem_gov"))
             .otherwise(F.lit("mixed")))


def starts_flag(c: str | Column, prefix: str) -> Column:
    """1.0 when the text starts with ``prefix``, else 0.0 (null text gives 0.0)."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False)).cast("double")


def threshold_label(c: str | Column, cut: float, high: str, low: str) -> Column:
    """``high`` at or above ``cut``, ``low`` below it, null for null."""
    c = _col(c)
    return F.when(c >= cut, F.lit(high)).when(c < cut, F.lit(low))


def indicator(c: str | Column, level) -> Column:
    """1.0 when the value equals ``level`` (null-safe), else 0.0."""
    return _col(c).eqNullSafe(F.lit(level)).cast("double")


def member_indicator(c: str | Column, members: Sequence) -> Column:
    """1.0 when the value is one of ``members``, else 0.0 (null gives 0.0)."""
    return F.coalesce(_col(c).isin(list(members)), F.lit(False)).cast("double")


def display_label(c: str | Column, labels: Mapping[str, str]) -> Column:
    """Readable label from a mapping, else the identifier with ``_`` as spaces, title-cased."""
    c = _col(c)
    fallback = F.initcap(F.replace(c, F.lit("_"), F.lit(" ")))
    if not labels:
        return fallback
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), fallback)
