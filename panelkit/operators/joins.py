"""Joins: fact alignment, enrichment, code lookups, spines and as-of matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def assert_unique(df: DataFrame, keys: Sequence[str], name: str = "table") -> DataFrame:
    """``df`` with a check, inside the plan, that no key combination repeats.

    A repeated covariate key would silently multiply rows in a left join. The
    check runs with the query that uses the table (no separate job): rows are
    counted per key and the query fails with ``raise_error`` on a count above
    one. The output is partitioned by ``keys``, which a following join on the
    same keys reuses.
    """
    counted = df.withColumn("__key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    message = F.concat(F.lit(f"{name}: key ("), F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]),
                       F.lit(") repeats"))
    ok = F.coalesce(F.when(F.col("__key_rows") > 1, F.raise_error(message)).cast("boolean"), F.lit(True))
    return counted.filter(ok).drop("__key_rows")


def align_facts(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two fact tables on ``keys``; every key of either side is kept.

    Rows with a null key never match (SQL semantics).
    """
    return a.join(b, list(keys), "full")


def enrich(df: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]],
           keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """Left-join chosen columns of several covariate tables on ``keys``.

    ``tables`` holds ``(table, columns)`` pairs. With ``check_unique`` each
    covariate table is checked for repeated keys before it is joined.
    """
    out = df
    for table, cols in tables:
        side = table.select(*keys, *cols)
        if check_unique:
            side = assert_unique(side, keys)
        out = out.join(side, list(keys), "left")
    return out


def lookup_code(df: DataFrame, col: str, dim: DataFrame, dim_key: str, dim_value: str,
                out: str, on_miss: str = "null") -> DataFrame:
    """Translate ``col`` through the code list ``dim`` into column ``out``.

    ``on_miss`` decides an unmatched code: ``null`` (keep the row, null value),
    ``drop`` (inner join) or ``keep`` (fall back to the code itself).
    """
    d = dim.select(F.col(dim_key).alias("__code"), F.col(dim_value).alias("__value"))
    d = d.dropDuplicates(["__code"])
    how = "inner" if on_miss == "drop" else "left"
    joined = df.join(d, F.col(col) == F.col("__code"), how)
    value = F.col("__value")
    if on_miss == "keep":
        value = F.coalesce(value, F.col(col).cast("string"))
    return joined.withColumn(out, value).drop("__code", "__value")


def panel_spine(entities: DataFrame, entity: str, lo: int, hi: int, period: str = "year") -> DataFrame:
    """Every entity × period pair, for periods ``lo`` to ``hi`` inclusive."""
    return (entities.select(entity).distinct()
            .withColumn(period, F.explode(F.sequence(F.lit(lo), F.lit(hi)))))


def effective_flag(spine: DataFrame, starts: DataFrame, entity: str, start_col: str,
                   out: str, period: str = "year") -> DataFrame:
    """1 from an entity's start period on (inclusive), 0 before it or without a start."""
    s = starts.select(entity, start_col).dropDuplicates([entity])
    joined = spine.join(s, entity, "left")
    flag = F.when(F.col(start_col).isNotNull() & (F.col(period) >= F.col(start_col)), 1).otherwise(0)
    return joined.withColumn(out, flag.cast("int")).drop(start_col)


def asof_prior(df: DataFrame, obs: DataFrame, key: str, time: str, value: str,
               out: str, obs_time: str = "year", strict: bool = True) -> DataFrame:
    """Attach the latest observation before each row's period, else the earliest one.

    For every ``(key, time)`` of ``df`` the value of ``obs`` at the largest
    ``obs_time`` strictly below ``time`` (``<=`` with ``strict=False``) is
    taken; with none, the earliest observation of the key. Both sides are first
    reduced to distinct ``(key, time)`` points, so the sort-based match below
    sees one row per period rather than per raw row, whatever the key's share
    of the data.
    """
    o = (obs.select(F.col(key).alias("__k"), F.col(obs_time).alias("__t"), F.col(value).alias("__v"))
         .filter(F.col("__k").isNotNull() & F.col("__t").isNotNull())
         .groupBy("__k", "__t").agg(F.first("__v", ignorenulls=True).alias("__v")))
    probes = (df.select(F.col(key).alias("__k"), F.col(time).alias("__t"))
              .filter(F.col("__k").isNotNull() & F.col("__t").isNotNull()).distinct())
    # Probe rows sort before observations at the same time when strict, after them otherwise.
    probe_order = 0 if strict else 1
    events = (o.select("__k", "__t", "__v", F.lit(1 - probe_order).alias("__o"), F.lit(False).alias("__probe"))
              .unionByName(probes.select("__k", "__t", F.lit(None).cast(obs.schema[value].dataType).alias("__v"),
                                         F.lit(probe_order).alias("__o"), F.lit(True).alias("__probe"))))
    w = Window.partitionBy("__k").orderBy("__t", "__o").rowsBetween(Window.unboundedPreceding, -1)
    prior = events.withColumn("__prior", F.last("__v", ignorenulls=True).over(w)).filter("__probe")
    earliest = o.groupBy("__k").agg(F.min_by("__v", "__t").alias("__first"))
    matched = (prior.join(earliest, "__k", "left")
               .select("__k", "__t", F.coalesce("__prior", "__first").alias(out)))
    return (df.join(matched, (F.col(key) == F.col("__k")) & (F.col(time) == F.col("__t")), "left")
            .drop("__k", "__t"))
