"""Fixed-width records: Latin-1 decoding, field slicing and repeated counters.

Lines may arrive as a binary column (one Latin-1 line per row) or as text
files. Positions are 1-based, as in Spark's ``substring``. Latin-1 maps one
byte to one character, so character positions equal byte positions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Layout of an agency arrest record: field -> (1-based start, width).
AGENCY_RECORD_LAYOUT: dict[str, tuple[int, int]] = {
    "record_type": (1, 1),
    "state_code": (2, 2),
    "agency": (4, 7),
    "offence": (23, 3),
}
# The 2 x 22 nine-character arrest counters start at position 41 (to 436);
# the agency name runs from 437 to the end of the line.
COUNTER_START, COUNTER_WIDTH, COUNTER_COUNT = 41, 9, 44
AGENCY_NAME_START = 437


def decode_latin1(c: str | Column) -> Column:
    """Decode a binary line as ISO-8859-1 text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.decode(c, "ISO-8859-1")


def slice_fields(text: Column, layout: Mapping[str, tuple[int, int]]) -> list[Column]:
    """One column per field of ``layout``, sliced from ``text`` as-is."""
    return [F.substring(text, start, width).alias(name) for name, (start, width) in layout.items()]


def sum_repeated_fields(text: Column, start: int, width: int, n: int) -> Column:
    """Sum ``n`` consecutive integer fields of ``width`` characters from ``start``.

    Each field is trimmed; blank fields, fields past the end of the line and
    anything but an optional sign and digits are skipped, negatives add.
    The counter area is split into its fields in one pass and blank fields
    are dropped before the array cast: a failed string-to-number cast costs
    tens of times a successful one, and most skipped fields are blank.
    """
    zero = F.lit(0).cast("bigint")
    region = F.substring(text, start, width * n)
    fields = F.split(region, f"(?s)(?<=\\G.{{{width}}})")
    present = F.filter(fields, lambda f: F.trim(f) != "")
    return F.aggregate(present.try_cast("array<bigint>"), zero, lambda acc, v: acc + F.coalesce(v, zero))


def parse_agency_lines(lines: DataFrame, line_col: str = "line", min_length: int = 25) -> DataFrame:
    """Slice agency records into fields and the counter total, keeping the other columns.

    Lines shorter than ``min_length`` bytes are left out. ``offence`` loses
    trailing spaces; ``agency_name`` is trimmed and null when empty.
    """
    raw = F.col(line_col)
    text = decode_latin1(raw)
    name = F.nullif(F.trim(F.substr(text, F.lit(AGENCY_NAME_START))), F.lit(""))
    others = [c for c in lines.columns if c != line_col]
    return (lines.filter(F.octet_length(raw) >= min_length)
            .withColumn("__text", text)
            .select(*others,
                    *slice_fields(F.col("__text"), {k: v for k, v in AGENCY_RECORD_LAYOUT.items() if k != "offence"}),
                    F.rtrim(F.substring(F.col("__text"), *AGENCY_RECORD_LAYOUT["offence"])).alias("offence"),
                    name.alias("agency_name"),
                    sum_repeated_fields(F.col("__text"), COUNTER_START, COUNTER_WIDTH, COUNTER_COUNT)
                    .alias("counter_total")))


def raw_lines(spark: SparkSession, path: str | list[str], folders: str = "") -> DataFrame:
    """Lines of text files as bytes (``line``), with their file and their place in its split (``block__``, ``row__``).

    Only a line feed ends a line; a carriage return is part of it. ``folders``
    declares the columns that folders named ``<column>=<value>`` stand for.
    """
    schema = ", ".join(filter(None, ["value string", folders]))
    read = spark.read.schema(schema).option("lineSep", "\n").text(path)
    return read.select(*[c for c in read.columns if c != "value"], F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("block__"),
                       F.monotonically_increasing_id().alias("row__"), F.col("value").cast("binary").alias("line"))


def split_positions(lines: DataFrame, *extra: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each split of each file: its first row, its number of lines and that of all splits before it.

    ``extra`` aggregates are worked out in the same pass; ``keep`` names columns that a file has one value of.
    """
    splits = lines.groupBy(*keep, "file_path", "block__").agg(
        F.min("row__").alias("first__"), F.count(F.lit(1)).alias("lines__"), *extra)
    earlier = Window.partitionBy("file_path").orderBy("block__").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("before__", F.coalesce(F.sum("lines__").over(earlier), F.lit(0)))


def line_number(row: str = "row__") -> Column:
    """1-based position in the file of a line's ``row`` beside the columns of ``split_positions``."""
    return F.col("before__") + F.col(row) - F.col("first__") + 1


def scan_lines(spark: SparkSession, path: str | list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Read text files as ``(file_path, line_no, text)`` rows decoded with ``encoding``.

    ``line_no`` is the 1-based position in the file, blank lines included. A
    line's position within its split comes from the scan, and each split
    starts where the counts of the earlier ones end, so no task holds a file.
    """
    raw = raw_lines(spark, path)
    return (raw.join(split_positions(raw), ["file_path", "block__"])
            .select("file_path", line_number().alias("line_no"), F.decode("line", encoding).alias("text")))


def scan_fixed_width(spark: SparkSession, path: str | list[str], layout: Mapping[str, tuple[int, int]],
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """Read fixed-width text files into one column per field of ``layout``, with file and line number."""
    lines = scan_lines(spark, path, encoding)
    return lines.select("file_path", "line_no", *slice_fields(F.col("text"), layout))
