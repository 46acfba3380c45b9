"""Landed JSON payloads: header-first tables, arrays of records and mixed shapes.

Each payload is one string column of one row, so these readers scale with the
number of payloads; parsing happens inside the JVM (``from_json`` and the
VARIANT functions), never in Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Variant type names (as ``schema_of_variant`` reports them) that hold JSON numbers.
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def json_header_table(df: DataFrame, col: str, fields: Mapping[str, str] | Sequence[str],
                      keep: Sequence[str] = (), row_no: str | None = None) -> DataFrame:
    """Turn ``[[header...], [row...], ...]`` payloads into one row per data row.

    Columns bind by header name, so the column order may differ between
    payloads. ``fields`` maps output names to header names (or lists header
    names kept as they are); a header name missing from a payload gives null.
    Values stay strings.
    """
    pairs = list(fields.items()) if isinstance(fields, Mapping) else [(f, f) for f in fields]
    arr = F.from_json(F.col(col), "array<array<string>>")
    staged = df.select(*keep, arr.alias("__arr")).filter(F.size("__arr") >= 1)
    staged = staged.select(*keep, F.col("__arr")[0].alias("__header"),
                           F.posexplode(F.slice("__arr", 2, F.greatest(F.size("__arr") - 1, F.lit(1))))
                           .alias("__pos", "__row"))
    out = []
    for name, header_name in pairs:
        idx = F.array_position(F.col("__header"), F.lit(header_name)).cast("int")
        out.append(F.when(idx > 0, F.try_element_at(F.col("__row"), idx)).alias(name))
    extra = [(F.col("__pos") + 1).alias(row_no)] if row_no else []
    return staged.filter(F.col("__row").isNotNull()).select(*keep, *extra, *out)


def json_records(df: DataFrame, col: str, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Turn ``[{...}, {...}]`` payloads into one row per object; absent keys are null."""
    return df.select(*keep, F.inline(F.from_json(F.col(col), ArrayType(schema))))


def json_unwrap(df: DataFrame, col: str, key: str = "data", keep: Sequence[str] = (),
                position: str = "record_no", record: str = "record") -> DataFrame:
    """Elements of list payloads or of ``{key: [...]}`` envelopes, objects only.

    A body that is not valid JSON, or of another shape, gives no rows; so do
    elements that are not objects. ``position`` is the 0-based index in the
    list; ``record`` is the element as ``map<string, variant>``.
    """
    v = F.try_parse_json(F.col(col))
    elems = F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                       F.try_variant_get(v, f"$.{key}", "array<variant>"))
    exploded = df.select(*keep, F.posexplode(elems).alias(position, "__elem"))
    return (exploded.select(*keep, F.col(position).cast("int").alias(position),
                            F.try_variant_get(F.col("__elem"), "$", "map<string,variant>").alias(record))
            .filter(F.col(record).isNotNull()))


def variant_type(v: Column) -> Column:
    """The JSON type name of a variant value (``BIGINT``, ``STRING``, ``VOID`` for null, …)."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    """True when the variant holds a JSON number (booleans and strings excluded)."""
    t = variant_type(v)
    return F.coalesce(F.exists(F.array(*[F.lit(x) for x in _NUMERIC_TYPES]), lambda p: t.startswith(p)),
                      F.lit(False))


def is_truthy(v: Column) -> Column:
    """False for an absent value, null, 0 and false; true for anything else."""
    t = variant_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    as_bool = F.try_variant_get(v, "$", "boolean")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
             .when(t == "BOOLEAN", F.coalesce(as_bool, F.lit(False)))
             .when(is_json_number(v), F.coalesce(as_double != 0, F.lit(False)))
             .otherwise(F.lit(True)))


def json_measure(record: Column, period_keys: Sequence[str], value_keys: Sequence[str]) -> tuple[Column, Column]:
    """Period and value of one ``map<string, variant>`` record.

    Period: the first of ``period_keys`` whose value is truthy, as int. Value:
    the first of ``value_keys`` present in the record (a JSON null stays null),
    else the sum of the JSON numbers among the remaining fields, period keys
    left out. Strings and booleans are never summed.
    """
    period = F.lit(None).cast("int")
    for k in reversed(period_keys):
        val = F.try_element_at(record, F.lit(k))
        period = F.when(is_truthy(val), F.try_variant_get(val, "$", "int")).otherwise(period)
    excluded = F.array(*[F.lit(k) for k in period_keys])
    numeric = F.map_filter(record, lambda k, v: ~F.array_contains(excluded, k) & is_json_number(v))
    fallback = F.aggregate(F.map_values(numeric), F.lit(0.0),
                           lambda acc, v: acc + F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0)))
    value = fallback
    for k in reversed(value_keys):
        val = F.try_element_at(record, F.lit(k))
        value = F.when(F.map_contains_key(record, F.lit(k)), F.try_variant_get(val, "$", "double")).otherwise(value)
    return period, value
