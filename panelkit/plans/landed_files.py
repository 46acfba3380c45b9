"""Raw files as they land: an account of every line of agency files, and typed police-staff extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.files import scan_csv_columns, scan_manifest
from panelkit.sources.fixed_width import line_number, split_positions

# First byte of a record -> its class.
RECORD_CLASSES = {"1": "header", "3": "detail", "9": "trailer"}
LINE_CLASSES = ("blank", "short", *RECORD_CLASSES.values(), "other")
UNUSABLE = ("short", "other")
STAFF_COLUMNS = {"staff_id": "bigint", "state_abbr": "string", "ori": "string", "agency_name": "string",
                 "officer_ct": "bigint", "civilian_ct": "bigint", "total_pe_ct": "bigint"}


def line_class(line: str = "line", min_length: int = 25) -> Column:
    """The first class that fits a line's bytes: blank, short, by its record type, or other."""
    kind = (F.when(F.trim(F.col(line).cast("string")) == "", "blank")
            .when(F.octet_length(line) < min_length, "short"))
    for byte, name in RECORD_CLASSES.items():
        kind = kind.when(F.substring(line, 1, 1) == F.lit(byte).cast("binary"), name)
    return kind.otherwise("other")


def file_ledger(lines: DataFrame, keys: tuple[str, ...] = ("year", "file_name")) -> DataFrame:
    """One row per file: how many lines it has, of each class, and the first unusable one.

    ``lines`` are ``raw_lines`` whose ``keys`` name the file. They are counted
    by split in one pass; line numbers follow from the counts.
    """
    classed = lines.withColumn("class__", line_class())
    splits = split_positions(
        classed, *[F.count_if(F.col("class__") == c).alias(f"{c}_lines") for c in LINE_CLASSES],
        F.min(F.when(F.col("class__").isin(*UNUSABLE), F.col("row__"))).alias("bad__"), keep=keys)
    return splits.groupBy(*keys).agg(F.sum("lines__").alias("lines"), *[F.sum(f"{c}_lines").alias(f"{c}_lines") for c in LINE_CLASSES],
                                     F.min(line_number("bad__")).alias("first_bad_line"))


def unusable_lines(lines: DataFrame, keys: tuple[str, ...] = ("year", "file_name")) -> DataFrame:
    """Short and other lines with their file, line number, class and bytes."""
    bad = lines.withColumn("class", line_class()).filter(F.col("class").isin(*UNUSABLE))
    return (bad.join(split_positions(lines), ["file_path", "block__"])
            .select(*keys, line_number().alias("line_no"), "class", "line"))


def staff_extracts(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Yearly staff extracts named in ``manifest`` (``path, data_year``) as one typed table, repeated rows included."""
    read = scan_manifest(spark, manifest, lambda paths: scan_csv_columns(spark, paths, STAFF_COLUMNS, file_path="file_path"),
                         stamp=("data_year",))
    return read.select("staff_id", F.col("data_year").cast("int").alias("data_year"), *list(STAFF_COLUMNS)[1:])
