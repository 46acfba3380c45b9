"""Window computations: label fill-down and signed run lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_down(df: DataFrame, col: str, partition: list[str], order: list[str], out: str | None = None,
              block_rows: int | None = None) -> DataFrame:
    """Carry the latest non-null ``col`` down the ordered rows of each partition.

    A plain window sends each partition to one task. With ``block_rows`` (and
    a single integer ``order`` column) the rows are cut into blocks of that
    many order values: each block is filled on its own, and the label carried
    into a block comes from a table with one row per block, so no task holds
    more than a block however large one partition grows.
    """
    out = out or col
    if block_rows is None:
        w = (Window.partitionBy(*partition).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.last(F.col(col), ignorenulls=True).over(w))
    (pos,) = order
    blocked = df.withColumn("__blk", F.floor(F.col(pos) / F.lit(block_rows)))
    keys = [*partition, "__blk"]
    last_in_block = (blocked.filter(F.col(col).isNotNull()).groupBy(*keys)
                     .agg(F.max_by(F.col(col), F.col(pos)).alias("__last")))
    carried = (_left_join_null_safe(blocked.select(*keys).distinct(), last_in_block, keys)
               .withColumn("__carry", F.last("__last", ignorenulls=True).over(
                   Window.partitionBy(*partition).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, "__carry"))
    inside = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = blocked.withColumn("__own", F.last(F.col(col), ignorenulls=True).over(inside))
    return (_left_join_null_safe(filled, carried, keys)
            .withColumn(out, F.coalesce("__own", "__carry"))
            .drop("__blk", "__own", "__carry"))


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null keys match each other, as a window partition groups them."""
    renamed = right.select(*[F.col(k).alias(f"__r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, cond, "left").drop(*[f"__r{i}" for i in range(len(keys))])


def signed_streak(df: DataFrame, flag: str, entity: str, period: str, seed: str | None = None,
                  out: str = "streak", switch_bonus: int = 1) -> DataFrame:
    """Signed run length of a 0/1 flag over each entity's rows in period order.

    A run of 1s counts up (+1, +2, …), a run of 0s counts down. In the first
    run the n-th row gets ``sign * (n + max(sign * seed, 0))``, so a seed of
    the same sign extends it; every later run gets ``sign * (n + switch_bonus)``
    (``switch_bonus=0`` gives plain run lengths). A null flag gives null and
    the next run counts as a later run.
    """
    w = Window.partitionBy(entity).orderBy(period)
    f = F.col(flag)
    prev = F.lag(f).over(w)
    rn = F.row_number().over(w)
    change = F.when(rn == 1, 0).when(f.isNull() | prev.isNull() | (f != prev), 1).otherwise(0)
    staged = df.withColumn("__change", change)
    staged = staged.withColumn("__run", F.sum("__change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    staged = staged.withColumn("__n", F.row_number().over(Window.partitionBy(entity, "__run").orderBy(period)))
    sign = F.when(f == 1, 1).when(f == 0, -1)
    seed_col = F.coalesce(F.col(seed), F.lit(0)) if seed else F.lit(0)
    bonus = F.when(F.col("__run") == 0, F.greatest(sign * seed_col, F.lit(0))).otherwise(F.lit(switch_bonus))
    return (staged.withColumn(out, (sign * (F.col("__n") + bonus)).cast("bigint"))
            .drop("__change", "__run", "__n"))
