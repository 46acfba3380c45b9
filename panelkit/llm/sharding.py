"""Shards by rendezvous hashing: every record goes to the shard that scores highest for its key.

A record's score on a shard depends only on its key, that shard and its
weight. A new shard therefore takes the records it wins and moves no other,
and shards receive records in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.sinks import write_and_read


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The winning shard (position in ``weights``) of each key; a null key counts as one key of its own."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be zero or more, one of them above zero")
    key = F.col(key) if isinstance(key, str) else key

    def score(shard: int, weight: float) -> Column:
        # The top 53 bits of the hash as a number strictly between 0 and 1; -ln(u) / w is then the
        # arrival time of a Poisson process with rate w, and the earliest arrival wins.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large a group is.

    ``df`` is written once, which fixes its partitions. Rows are numbered
    within group and partition, and each partition starts where the earlier
    ones end, so no task sees a whole group. ``df`` must hold narrow rows.
    """
    placed = write_and_read(df.withColumns({"part__": F.spark_partition_id(),
                                            "row__": F.monotonically_increasing_id()}), "numbered_rows")
    sizes = placed.groupBy(group, "part__").agg(F.count(F.lit(1)).alias("n__"))
    before = F.sum("n__").over(Window.partitionBy(group).orderBy("part__").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(F.col(group).alias("group__"), F.col("part__").alias("from__"),
                          F.coalesce(before, F.lit(0)).alias("start__"))
    within = F.row_number().over(Window.partitionBy(group, "part__").orderBy("row__")) - 1
    return (placed.withColumn("within__", within)
            .join(starts, (F.col(group) == F.col("group__")) & (F.col("part__") == F.col("from__")))
            .select(*df.columns, (F.col("start__") + F.col("within__")).alias(name)))


def assign_shards(docs: DataFrame, shards: int = 40, weights: Sequence[float] | None = None,
                  new_weight: float = 1.0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` of every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 length plus 16 bytes; ``slot`` numbers a
    shard's records from 0; ``grown_shard`` is the shard once another one of
    ``new_weight`` is added. A null text has size 16 and the checksum of an
    empty one; rows that repeat an id share its shard and keep their own slots.
    """
    weights = list(weights or [1.0] * shards)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), rendezvous_shard("doc_id", weights).alias("shard"),
                       rendezvous_shard("doc_id", [*weights, new_weight]).alias("grown_shard"))
    return number_within(rows, "shard", "slot").select("doc_id", "size", "text_crc32", "shard",
                                                       F.col("slot").cast("long").alias("slot"), "grown_shard")
