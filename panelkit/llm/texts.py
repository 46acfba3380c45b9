"""Running a Python function over the text column of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

# Texts turned into Python objects at a time.
SLICE = 256


def batch_function(make: Callable[[], Callable[[list], list]], schema: str | DataType, as_bytes: bool = False):
    """A column function from one text column to ``schema``.

    ``make`` runs once in each task, so tables it builds are shared by the
    task's rows. The function it returns takes a list of texts (``None`` for
    null; UTF-8 bytes with ``as_bytes``) and returns one value per text. It is
    marked non-deterministic so that a filter on its result never runs it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = to_arrow_type(kind)
        run = make()
        for batch in batches:
            texts = batch.cast(pa.binary()) if as_bytes else batch
            parts = [pa.array(run(texts.slice(i, SLICE).to_pylist()), type=arrow_type)
                     for i in range(0, len(texts), SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=arrow_type)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    return F.arrow_udf(apply, returnType=kind).asNondeterministic()


def text_function(make: Callable[[], Callable], schema: str | DataType, as_bytes: bool = False):
    """As ``batch_function``, for a function of a single text."""

    def make_batch():
        one = make()
        return lambda texts: [one(t) for t in texts]

    return batch_function(make_batch, schema, as_bytes)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_fields(df: DataFrame, keep: list[str], result: Column, schema: str | StructType) -> DataFrame:
    """``keep`` followed by the fields of the struct column ``result``; other columns of ``df`` are dropped."""
    fields = (_parse_datatype_string(schema) if isinstance(schema, str) else schema).names
    return (df.select(*keep, result.alias("result__"))
            .select(*keep, *[F.col("result__")[f].alias(f) for f in fields]))
