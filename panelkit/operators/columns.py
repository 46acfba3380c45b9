"""Column shaping: conforming names, indicator columns, products and flattening lookup maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.categories import indicator, member_indicator


def conform_columns(df: DataFrame, rename: Mapping[str, str], keep: Sequence[str] = (),
                    ignore_missing: bool = True) -> DataFrame:
    """Keep ``keep`` as they are and the columns of ``rename`` (source -> new name), in one ``select``.

    Every rename reads the input columns, so two columns can swap names. With
    ``ignore_missing`` a named column absent from ``df`` is skipped; otherwise
    Spark reports it.
    """
    present = set(df.columns)

    def wanted(c: str) -> bool:
        return c in present or not ignore_missing

    cols = [F.col(c) for c in keep if wanted(c)]
    cols += [F.col(src).alias(dst) for src, dst in rename.items() if wanted(src)]
    return df.select(*cols)


def dummies(df: DataFrame, col: str, levels: Sequence, prefix: str | None = None) -> DataFrame:
    """One 0.0/1.0 column ``<prefix>_<level>`` per listed level; other levels and null give 0.0 everywhere."""
    name = prefix or col
    return df.withColumns({f"{name}_{level}": indicator(col, level) for level in levels})


def group_dummies(df: DataFrame, col: str, groups: Mapping[str, Sequence], base: str | None = None) -> DataFrame:
    """One 0.0/1.0 column per named group of values; ``base`` (if given) is 1 minus their sum.

    Values in no group, and null, belong to the base group.
    """
    out = df.withColumns({name: member_indicator(col, members) for name, members in groups.items()})
    if base:
        rest = F.lit(1.0)
        for name in groups:
            rest = rest - F.col(name)
        out = out.withColumn(base, rest)
    return out


def interactions(df: DataFrame, pairs: Sequence[tuple[str, str]], names: Sequence[str] | None = None) -> DataFrame:
    """Add the product of each pair of columns as a double, named ``a*b`` unless ``names`` are given."""
    names = list(names) if names is not None else [f"{a}*{b}" for a, b in pairs]
    return df.withColumns({n: F.col(a).cast("double") * F.col(b).cast("double") for n, (a, b) in zip(names, pairs)})


def flatten_lookup(df: DataFrame, col: str, names: Sequence[str] = ("key", "value")) -> DataFrame:
    """Long rows from a lookup column, keeping the other columns.

    A map gives one row per entry; a map of maps (``entity -> period ->
    value``) one row per leaf, with one key column per level: ``names`` lists
    the key columns, then the value column. An array of structs gives one
    row per element with the struct's fields as columns (``names`` unused).
    """
    keep = [c for c in df.columns if c != col]
    if df.schema[col].dataType.typeName() == "array":
        return df.select(*keep, F.inline(col))
    *keys, value = names
    out = df.select(*keep, F.explode(col).alias(keys[0], "__v0"))
    for level, key in enumerate(keys[1:], start=1):
        out = out.select(*keep, *keys[:level], F.explode(f"__v{level - 1}").alias(key, f"__v{level}"))
    return out.withColumnRenamed(f"__v{len(keys) - 1}", value)
