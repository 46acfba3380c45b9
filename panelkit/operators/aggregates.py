"""Aggregations: counts, sums, means, profiles, histograms and correlations.

Every aggregate is a single ``groupBy``/``agg`` so Spark runs a partial
(map-side) aggregation before the shuffle; hot keys are combined where the
rows live rather than in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def group_count(df: DataFrame, keys: Sequence[str], out: str = "rows") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def conditional_counts(df: DataFrame, keys: Sequence[str], conds: Mapping[str, Column | None]) -> DataFrame:
    """Count a population and subsets of it in one pass.

    ``conds`` maps output names to predicates; ``None`` counts every row. An
    empty subset gives null rather than 0.
    """
    aggs = []
    for name, cond in conds.items():
        if cond is None:
            aggs.append(F.count(F.lit(1)).alias(name))
        else:
            aggs.append(F.nullif(F.count_if(F.coalesce(cond, F.lit(False))), F.lit(0)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def group_sum(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Sum measures per key; an all-missing group sums to 0. Null keys drop."""
    pairs = cols.items() if isinstance(cols, Mapping) else [(c, c) for c in cols]
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[F.coalesce(F.sum(src), F.lit(0)).alias(out) for out, src in pairs])


def keep_last(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """The record with the largest ``order`` per key wins; on ties all columns come from one of the tied records."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("last__")).select(
        *keys, *[F.col("last__")[c].alias(c) for c in cols])


def total_or_parts(df: DataFrame, keys: Sequence[str], code: str, value: str, order: str,
                   total: str, parts: Sequence[str], out: str) -> DataFrame:
    """Per unit: the last ``total`` record's value if any (even 0), else the sum of the last parts.

    ``keys`` identify the unit; within it, the record with the largest
    ``order`` per code wins. Missing parts count 0. One aggregation does both
    steps, so the microdata is shuffled once.
    """
    c = F.col(code)

    def last_of(x: str) -> Column:
        return F.max_by(F.col(value), F.when(c == x, F.col(order)))

    agg = [last_of(total).alias("__total")] + [last_of(p).alias(f"__part_{i}") for i, p in enumerate(parts)]
    parts_sum = F.lit(0).cast("bigint")
    for i in range(len(parts)):
        parts_sum = parts_sum + F.coalesce(F.col(f"__part_{i}"), F.lit(0))
    return (df.groupBy(*keys).agg(*agg)
              .withColumn(out, F.coalesce(F.col("__total"), parts_sum)))


def group_mean(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Unweighted means per key (a mean of ratios when the columns are ratios)."""
    pairs = cols.items() if isinstance(cols, Mapping) else [(c, c) for c in cols]
    return df.groupBy(*keys).agg(*[F.avg(src).alias(out) for out, src in pairs])


def weighted_mean_expr(x: str, w: str) -> Column:
    """``sum(x * w) / sum(w)`` over rows where both are present."""
    both = F.col(x).isNotNull() & F.col(w).isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(x) * F.col(w))),
                        F.sum(F.when(both, F.col(w))).cast("double"))


def weighted_mean(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str] | Sequence[str], w: str) -> DataFrame:
    """Weighted means per key, each over the rows where value and weight are present."""
    pairs = cols.items() if isinstance(cols, Mapping) else [(c, c) for c in cols]
    return df.groupBy(*keys).agg(*[weighted_mean_expr(src, w).alias(out) for out, src in pairs])


def distinct_profile(df: DataFrame, entity: str, period: str) -> DataFrame:
    """One row: row count, distinct non-null entities and the sorted distinct periods."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(entity)).alias("states"),
                  F.sort_array(F.collect_set(F.col(period))).alias("years"))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000,
             label: str = "measure") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, one row each.

    Quartiles interpolate linearly between closest ranks. ``exact=False``
    switches to ``percentile_approx`` for columns too large to hold in one
    buffer per group.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        q = (F.percentile(x, [0.25, 0.5, 0.75]) if exact
             else F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).cast("array<double>"))
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).cast("double").alias(f"lo{i}"), q.alias(f"q{i}"), F.max(x).cast("double").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias(label), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                     F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                     F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                     F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NaN counts as missing), one row per column."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def coverage(df: DataFrame, period: str, entity: str, out: str = "rows") -> DataFrame:
    """Rows with a non-null entity per period (not a distinct count)."""
    return df.groupBy(period).agg(F.count(F.col(entity)).alias(out))


def value_counts(df: DataFrame, col: str, out: str = "rows", rank: str = "rank") -> DataFrame:
    """Frequency of each non-null value, with rank 1 for the most frequent (ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    w = Window.orderBy(F.desc(out), F.asc(col))
    return counts.withColumn(rank, F.row_number().over(w))


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed and empty bins are kept.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``. A zero range is widened by
    0.5 on each side. The bounds are one aggregated row, joined to every value.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    bounds = (vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
              .select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                      F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
              .filter(F.col("lo").isNotNull())
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins)))
    edge = lambda b: F.col("lo") + (b - 1) * F.col("w")
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    binned = vals.crossJoin(F.broadcast(bounds)).withColumn("b0", guess)
    # Move the estimate to the bin whose computed edges hold the value.
    b1 = F.when((F.col("b0") > 1) & (F.col("x") < edge(F.col("b0"))), F.col("b0") - 1).otherwise(F.col("b0"))
    binned = binned.withColumn("b1", b1)
    b2 = F.when((F.col("b1") < bins) & (F.col("x") >= edge(F.col("b1") + 1)), F.col("b1") + 1).otherwise(F.col("b1"))
    counts = binned.withColumn("bin", b2).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = (bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper")))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations, strict lower triangle, in one pass.

    One row per pair ``(a, b)`` with ``b`` listed before ``a``. ``n`` is the
    number of rows where both are present; ``corr`` is null for fewer than two
    such rows or a constant side.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{j}"),
                 F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{j}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{j}").cast("bigint").alias("n"),
                     F.when(F.col(f"n{j}") >= 2, F.col(f"r{j}")).alias("corr"))
            for j, (a, b) in enumerate(pairs)]
    return wide.select(F.inline(F.array(*rows)))


def target_moments(df: DataFrame, col: str) -> DataFrame:
    """Mean and population standard deviation of a label."""
    return df.agg(F.avg(col).alias("mean"), F.stddev_pop(col).alias("std"))


def attrition(df: DataFrame, stages: Sequence[tuple[str, Column | None]]) -> DataFrame:
    """Rows left after each successive filter, in one pass.

    ``stages`` holds ``(name, predicate)``; predicates accumulate, and
    ``None`` keeps every row.
    """
    cum = F.lit(True)
    aggs = []
    for i, (_, cond) in enumerate(stages):
        if cond is not None:
            cum = cum & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(cum).alias(f"s{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("rows"))
            for i, (name, _) in enumerate(stages)]
    return wide.select(F.inline(F.array(*rows)))


def group_trends(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """One least-squares line of ``y`` on ``x`` per group, with its R² and row count.

    Slope and intercept need at least two distinct ``x``; R² is null for a
    constant ``y``.
    """
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = both.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(yy, xx).alias("sxx"),
                              F.regr_syy(yy, xx).alias("syy"), F.regr_sxy(yy, xx).alias("sxy"),
                              F.regr_avgx(yy, xx).alias("mx"), F.regr_avgy(yy, xx).alias("my"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return g.select(key, F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                           F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


__all__ = ["group_count", "conditional_counts", "group_sum", "keep_last", "total_or_parts", "group_mean",
           "weighted_mean", "weighted_mean_expr", "distinct_profile", "describe", "null_profile", "coverage",
           "value_counts", "histogram", "correlation_matrix", "target_moments", "attrition", "group_trends"]
