"""Delimited files and per-period file manifests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts that stand for a missing value in delimited files, beside the empty one.
MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                  "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Quotes are doubled inside quoted values, which may hold line breaks; outer spaces belong to a value.
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def known(col: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """A text column without the empty text and the tokens that stand for a missing value."""
    return F.when(~F.col(f"`{col}`").isin("", *missing), F.col(f"`{col}`"))


def scan_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read headered CSV; a declared ``schema`` binds by position, otherwise types are inferred.

    Empty fields and missing-value tokens become null before types are
    inferred, so a numeric column that holds ``NA`` stays numeric. A file is
    read by one task, since quoted values may hold line breaks.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    df = (reader.schema(schema) if schema is not None else reader).csv(path)
    df = df.select(*[known(name, missing).alias(name) if kind == "string" else F.col(f"`{name}`") for name, kind in df.dtypes])
    return df if schema is not None or not df.columns else infer_types(df)


def infer_types(df: DataFrame, types: tuple[str, ...] = ("bigint", "double", "boolean", "date", "timestamp")) -> DataFrame:
    """Cast each text column to the first of ``types`` that fits all its values; a column without values stays text."""
    names = [f"`{name}`" for name in df.columns]
    fits = [F.every(F.col(n).isNull() | F.col(n).try_cast(t).isNotNull()).alias(f"{i}_{t}")
            for i, n in enumerate(names) for t in types]
    found = df.agg(*fits, *[F.count(n).alias(f"{i}_values") for i, n in enumerate(names)]).first()
    kinds = [next((t for t in types if found[f"{i}_values"] and found[f"{i}_{t}"]), "string") for i in range(len(names))]
    return df.select(*[F.col(n).cast(t).alias(name) for n, t, name in zip(names, kinds, df.columns)])


def scan_csv_columns(spark: SparkSession, path: str | list[str], types: Mapping[str, str],
                     missing: Sequence[str] = MISSING_TOKENS, file_path: str | None = None) -> DataFrame:
    """Read only the named columns of a wide headered CSV and cast each to its type.

    Files are read as text and columns are picked by header name (a CSV schema
    would bind by position); the projection prunes the rest. Missing-value
    tokens and values that do not parse as the declared type become null.
    ``file_path`` names an extra column for the file that a row came from.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    source = [F.col("_metadata.file_path").alias(file_path)] if file_path else []
    return raw.select(*source, *[known(name, missing).try_cast(dtype).alias(name) for name, dtype in types.items()])


def scan_manifest(spark: SparkSession, manifest: DataFrame, reader: Callable[[list[str]], DataFrame],
                  path_col: str = "path", stamp: tuple[str, ...] = ("year", "source")) -> DataFrame:
    """Read every file named in ``manifest`` in one scan and stamp its columns on the rows.

    ``reader`` receives the list of paths and must return a DataFrame carrying
    a column ``file_path`` taken from ``_metadata.file_path``. Files are told
    apart by their absolute path; scheme and host may be left out.
    """
    paths = [r[0] for r in manifest.select(path_col).distinct().collect()]

    def plain(path):
        return F.regexp_replace(F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/+", "/")

    stamps = manifest.select(plain(F.col(path_col)).alias("path__"), *[c for c in stamp if c in manifest.columns])
    read = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))  # the scan reports paths in URL form
    return reader(paths).withColumn("path__", plain(read)).join(stamps, "path__", "left").drop("path__")
