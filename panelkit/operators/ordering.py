"""Sorts, top-k and ranks.

Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition. Ranks that need a global
order are only taken on already-aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_panel(df: DataFrame, keys: Sequence[str], limit: int | None = None) -> DataFrame:
    """Multi-key ascending sort with nulls last, and an optional limit."""
    out = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return out.limit(limit) if limit is not None else out


def _ranked(df: DataFrame, order: list[Column], k: int, rank: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, col: str, k: int, keys: Sequence[str], rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``col`` (nulls excluded), ties by ``keys`` ascending."""
    order = [F.col(col).desc()] + [F.col(x).asc() for x in keys]
    return _ranked(df.filter(F.col(col).isNotNull()), order, k, rank)


def bottom_k(df: DataFrame, col: str, k: int, keys: Sequence[str], rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the smallest ``col`` (nulls excluded), ties by ``keys`` ascending."""
    order = [F.col(col).asc()] + [F.col(x).asc() for x in keys]
    return _ranked(df.filter(F.col(col).isNotNull()), order, k, rank)


def rank_entities(df: DataFrame, score: str, entity: str, descending: bool = True, rank: str = "rank") -> DataFrame:
    """Rank every row of an aggregated table by ``score``, ties by ``entity`` ascending."""
    s = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    return df.withColumn(rank, F.row_number().over(Window.orderBy(s, F.col(entity).asc())))


def arg_max(df: DataFrame, label: str, score: str, position: str | None = None) -> DataFrame:
    """One row holding the label of the highest score; the first (smallest position) wins ties."""
    if position is None:
        order = F.col(score)
    else:
        order = F.struct(F.col(score), (-F.col(position)).alias("p"))
    return df.filter(F.col(score).isNotNull()).agg(F.max_by(F.col(label), order).alias(label))
