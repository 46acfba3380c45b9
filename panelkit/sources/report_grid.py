"""Headerless report sheets exported as CSV: one row of cells per line, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.fixed_width import scan_lines

# A cell behind its comma: quoted, with doubled quotes inside, or plain.
_CELL = r',("(?:[^"]|"")*+"|[^,]*+)'


def split_csv_line(text) -> F.Column:
    """Cells of one CSV line; quoted cells lose their quotes and ``""`` becomes ``"``."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CELL), F.lit(1))
    return F.transform(cells, lambda c: F.regexp_replace(F.regexp_replace(c, r'^"|"$', ""), '""', '"'))


def scan_report_grid(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read sheets as ``(file_name, row_no, cells)``; ``row_no`` is the 1-based line in the file.

    Row order carries meaning in a report sheet (labels apply to the rows
    below them), so the position in the file is kept for later windows.
    """
    lines = scan_lines(spark, path, encoding)
    return lines.select(F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
                        F.col("line_no").alias("row_no"), split_csv_line(F.col("text")).alias("cells"))
