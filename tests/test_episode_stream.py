"""The streaming episode counts: repeats across micro-batches, and how much state a small arrival touches."""

from __future__ import annotations

import os
from datetime import datetime

from panelkit.streaming.episodes import ADMISSION_STREAM_SCHEMA, current_table, start_episode_counts


def test_state_is_split_by_cores_and_repeats_count_once(spark, tmp_path):
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    states = spark.createDataFrame([("Elford", 1, "state")], "juris_name string, fips int, kind string")
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    settings = dict(spark.conf.getAll)
    try:
        spark.conf.set(partitions, "200")
        for day, episodes in ((1, [1, 2]), (2, [2, 3])):  # episode 2 is delivered again after the restart
            rows = [(e, 2016, 1, 2, datetime(2017, 1, day)) for e in episodes]
            spark.createDataFrame(rows, ADMISSION_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            start_episode_counts(spark, source, states, output, checkpoint).awaitTermination()
        assert spark.conf.get(partitions) == "200"
    finally:
        spark.conf.set(partitions, before)
    assert dict(spark.conf.getAll) == settings
    assert [tuple(r) for r in current_table(spark, output).collect()] == [("Elford", 2016, 3, 3)]
    stores = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(stores) <= 2 * spark.sparkContext.defaultParallelism
