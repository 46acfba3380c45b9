"""Table sinks: overwrite a table, or one folder per period plus the combined table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.session import fresh_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Overwrite the table at ``path`` (Parquet by default, headered CSV with ``fmt='csv'``)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_by_period(df: DataFrame, path: str, period: str = "year", fmt: str = "parquet",
                    max_rows_per_file: int = 5_000_000) -> str:
    """Write one folder per period (``period=<value>``); the root folder is the combined table.

    Readers that filter on the period prune to the matching folders. Every
    task writes the periods of its own input split, so no task holds a whole
    period however large one grows; ``max_rows_per_file`` bounds each file.
    """
    (df.write.mode("overwrite").partitionBy(period).option("maxRecordsPerFile", max_rows_per_file)
     .format(fmt).save(path))
    return path


def write_and_read(df: DataFrame, name: str, fmt: str = "parquet", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder for job ``name`` under the shared scratch root; return it read back.

    The written table cuts the lineage: a lost executor re-reads it instead of
    recomputing the plan that produced it, and nothing passes through the
    Spark driver.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    out = spark.read.format(fmt).schema(df.schema).load(path)
    if partition_by:
        out = out.select(*df.columns)
    return out
