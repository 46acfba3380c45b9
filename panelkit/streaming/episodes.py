"""Episode counts maintained by a Structured Streaming query as admission records keep arriving.

Records stream from a folder of Parquet files. Repeated deliveries of an
episode are dropped by a streaming deduplication keyed by ``episode_id``;
its state lives in the checkpoint, so a repeat is recognised however late
it comes and after any restart. Kept episodes are counted per state and
admission year by a streaming aggregation in update mode, and every
micro-batch upserts the changed state-years into the stored table.

The stored table is versioned: micro-batch ``b`` writes the full table to
``<output>/batch_id=<b>``, built from the previous version and the changed
rows. A micro-batch that is replayed after a failure rewrites the same
folder from the same inputs, so restarts never count twice. The current
table is the highest version.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ByteType, LongType, ShortType, StructField, StructType, TimestampType)

from panelkit.plans.admissions import ANY_SUBSTANCE, DRUG_SUBSTANCE
from panelkit.plans.arrests import STUDY_YEARS, state_list

# Columns of the admission records the stream reads, with their stored types.
ADMISSION_STREAM_SCHEMA = StructType([
    StructField("episode_id", LongType()),
    StructField("admyr", ShortType()),
    StructField("stfips", ByteType()),
    StructField("alcdrug", ByteType()),
    StructField("received_at", TimestampType()),
])
VERSION_COLUMN = "batch_id"
# State store of the stream. The deduplication keeps every episode id seen, so
# its state grows with the data; RocksDB keeps it on local disk with
# checkpointed snapshots instead of in executor memory.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch then stores its changes instead of a snapshot of all state.
CHANGELOG_SETTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def running_counts(admissions: DataFrame, jurisdictions: DataFrame,
                   years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Streaming (or batch) running counts per state and admission year of distinct kept episodes.

    ``drug_count`` stays a plain count here; the stored table turns 0 into null.
    """
    kept = (admissions.select("episode_id", "admyr", "stfips", "alcdrug")
            .filter(F.col("admyr").between(*years) & F.col("alcdrug").isin(*ANY_SUBSTANCE)))
    states = state_list(jurisdictions).select(F.col("fips").alias("__fips"), F.col("juris_name").alias("state"))
    distinct = kept.dropDuplicates(["episode_id"])
    placed = distinct.join(states, F.col("stfips").cast("int") == F.col("__fips"), "inner")
    return (placed.groupBy("state", F.col("admyr").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("all_count"),
                 F.sum(F.when(F.col("alcdrug").isin(*DRUG_SUBSTANCE), 1).otherwise(0)).alias("drug_count")))


def _as_output(df: DataFrame) -> DataFrame:
    return df.select("state", F.col("year").cast("int"), F.col("all_count").cast("bigint").alias("treatment_admissions"),
                     F.nullif(F.col("drug_count").cast("bigint"), F.lit(0)).alias("drug_treatment_admissions"))


def current_table(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """The highest stored version of the counts table (below ``before``, if given), or ``None`` if there is none."""
    try:
        stored = spark.read.parquet(output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        stored = stored.filter(F.col(VERSION_COLUMN) < before)
    latest = stored.agg(F.max(VERSION_COLUMN)).first()[0]
    if latest is None:
        return None
    return stored.filter(F.col(VERSION_COLUMN) == latest).drop(VERSION_COLUMN)


def _upsert_into(output: str):
    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = _as_output(changed).persist()  # used twice below, and counting it again would repeat the whole batch
        base = current_table(spark, output, before=batch_id)
        table = fresh if base is None else base.join(fresh.select("state", "year"), ["state", "year"],
                                                     "left_anti").unionByName(fresh)
        # One file per version: the table has one row per state and year.
        try:
            (table.repartition(1).write.mode("overwrite")
             .parquet(f"{output}/{VERSION_COLUMN}={batch_id}"))
        finally:
            fresh.unpersist()
    return upsert


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings that a starting stream copies; the session gets its own back afterwards.

    Every state partition opens and commits its stores in each micro-batch,
    however few rows arrive, so there are two for each core and no more.
    """
    partitions = min(int(spark.conf.get(PARTITIONS_SETTING)), 2 * spark.sparkContext.defaultParallelism)
    settings = {PARTITIONS_SETTING: str(partitions)}
    if spark.conf.get(STATE_STORE_SETTING, IN_MEMORY_STATE_STORE) == IN_MEMORY_STATE_STORE:
        settings |= {STATE_STORE_SETTING: ROCKSDB_STATE_STORE, CHANGELOG_SETTING: "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_episode_counts(spark: SparkSession, source: str, jurisdictions: DataFrame, output: str,
                         checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files in ``source``; counts land versioned under ``output``.

    ``checkpoint`` holds the stream's offsets and its deduplication and
    aggregation state; restarting with the same folder resumes where it
    stopped. With ``available_now`` the query processes what is present and
    stops. Unless the session names a state store, the RocksDB store is used,
    because the deduplication state holds every episode id.
    """
    stream = (spark.readStream.schema(ADMISSION_STREAM_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    counts = running_counts(stream, jurisdictions)
    writer = (counts.writeStream.outputMode("update").foreachBatch(_upsert_into(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _stream_settings(spark):
        return writer.start()
