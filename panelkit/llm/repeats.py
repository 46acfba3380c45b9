"""Windows of a text that an earlier document holds as well, found behind a count-min prefilter.

A window is a fixed number of consecutive units, words or bytes. Its anchor is
the smallest hash among its short grams: equal windows have equal anchors, so
a count of anchors never falls below the count of a window that they stand
for. Every task sketches the anchors of its documents; the merged sketch
overestimates how many documents hold each one. A second pass groups exactly
the windows whose estimate is two or more, so none that repeats is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

BASE, SALTS = 0x9E3779B97F4A7C15, (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Base of the second hash of a window.
CHECK_BASE = 0xD6E8FEB86659FD93
# Sketch cells per row as a power of two, and the parts they are merged in, so small that two bytes name a cell. The
# merged sketch takes a bit a cell: 32 MB for both rows. Its size is fixed; above some hundred million anchors it lets
# more single windows through.
CELL_BITS, PART_BITS = 27, 11
# Anchors sketched, and windows sent on, before a task hands over what it has.
CHUNK = 1 << 20
KEPT_POWERS = 1 << 16
PART_CELLS = 1 << CELL_BITS - PART_BITS


@dataclass(frozen=True)
class Units:
    """How a text is cut into units, as one 64-bit hash each, and the units in a gram and a window."""

    cut: Callable[[bytes], np.ndarray]
    gram: int
    window: int


def word_units(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole word."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(SALTS[0])
    return x ^ x >> np.uint64(29)


BYTE_UNITS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_units(text: bytes) -> np.ndarray:
    return BYTE_UNITS[np.frombuffer(text, np.uint8)]


@cache
def usual_powers(base: int, sign: int) -> np.ndarray:
    return np.cumprod(np.full(KEPT_POWERS, pow(base, sign, 1 << 64), np.uint64))


def powers(base: int, sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, or of its inverse, modulo 2**64; those for usual texts are worked out once."""
    if n <= KEPT_POWERS:
        return usual_powers(base, sign)[:n]
    return np.cumprod(np.full(n, pow(base, sign, 1 << 64), np.uint64))


def run_hashes(units: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Polynomial hash of every run of ``length`` units, modulo 2**64."""
    n = len(units) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    sums = np.cumsum(units * powers(base, 1, len(units)))
    out = sums[length - 1:].copy()
    out[1:] -= sums[:n - 1]
    out *= powers(base, -1, n)
    return mixed(out)


def anchors(units: np.ndarray, gram: int, window: int) -> np.ndarray:
    """The smallest gram hash in every window."""
    least, reach, width = run_hashes(units, gram), 1, window - gram + 1
    if len(least) < width:
        return np.zeros(0, np.uint64)
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[:len(least) - (width - reach)], least[width - reach:])


def heads(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)


def cells(anchor: np.ndarray, salt: int) -> np.ndarray:
    """The cell of each anchor in the row of the sketch that ``salt`` stands for."""
    return mixed(anchor * np.uint64(salt)) >> np.uint64(64 - CELL_BITS)


def _sketch(units: Units):
    """Partition function: documents to the cells they count in, by part of the sketch."""

    def flush(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchor = np.concatenate(found)
        for row, salt in enumerate(SALTS):
            cell, count = np.unique(cells(anchor, salt), return_counts=True)
            part, at = cell >> np.uint64(CELL_BITS - PART_BITS), (cell & np.uint64(PART_CELLS - 1)).astype("<u2")
            edges = [*heads(part).tolist(), len(part)]
            yield pa.RecordBatch.from_pylist([{"part": row << PART_BITS | int(part[a]), "cells": at[a:b].tobytes(),
                                               "again": at[a:b][count[a:b] > 1].tobytes()}
                                              for a, b in zip(edges, edges[1:])], SKETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                anchor = anchors(units.cut(text.as_py() or b""), units.gram, units.window)
                found.append(np.unique(anchor[heads(anchor)]))
                n += len(found[-1])
                if n >= CHUNK:
                    yield from flush(found)
                    found, n = [], 0
        if n:
            yield from flush(found)

    return run


SKETCH = pa.schema([("part", pa.int32()), ("cells", pa.binary()), ("again", pa.binary())])
MERGED = pa.schema([("part", pa.int32()), ("repeated", pa.binary())])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition function: add up the sketches of each part, keeping whether a cell counts two or more."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            if part not in once:
                once[part], twice[part] = np.zeros(PART_CELLS, bool), np.zeros(PART_CELLS, bool)
            seen, again, at = once[part], twice[part], np.frombuffer(row["cells"], "<u2")
            again[at[seen[at]]] = True
            again[np.frombuffer(row["again"], "<u2")] = True
            seen[at] = True
    yield pa.RecordBatch.from_pylist([{"part": part, "repeated": np.packbits(again, bitorder="little").tobytes()}
                                      for part, again in twice.items()], MERGED)


def repeated_cells(docs: DataFrame, units: Units) -> np.ndarray:
    """For each row of the sketch, a bit for every cell in which two or more anchors were counted."""
    parts = (docs.select("text").mapInArrow(_sketch(units), "part int, cells binary, again binary")
             .repartition("part").mapInArrow(_merge, "part int, repeated binary"))
    out = np.zeros((len(SALTS) << PART_BITS, PART_CELLS // 8), np.uint8)
    for row in parts.collect():
        out[row.part] = np.frombuffer(row.repeated, np.uint8)
    return out.reshape(len(SALTS), -1)


def seems_repeated(anchor: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether the sketch counts each anchor in two or more documents."""
    at = np.arange(len(anchor))
    for bits, salt in zip(sketch, SALTS):  # most single anchors already fail in the first row
        cell = cells(anchor[at], salt)
        at = at[(bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(anchor), bool)
    out[at] = True
    return out


def _candidates(units: Units, sketch, schema: pa.Schema):
    """Partition function: documents to their windows that the sketch takes for repeated.

    Of equal windows in one task, only those in the document with the smallest
    id are sent on: all others are known to repeat it, and leave the task as
    unbroken stretches of starts. A passage that every document holds thus
    takes few rows.
    """

    def flush(ids, copies, rows, starts, hashes) -> pa.RecordBatch:
        ids, copies, row, start = pa.concat_arrays(ids), pa.concat_arrays(copies), np.concatenate(rows), np.concatenate(starts)
        window, check = np.concatenate(hashes, axis=1)
        rank = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)[row]
        order = np.lexsort((rank, check, window))
        begin = np.flatnonzero(np.append(True, (np.diff(window[order]) != 0) | (np.diff(check[order]) != 0)))
        known = np.empty(len(order), bool)
        known[order] = rank[order] > np.repeat(rank[order][begin], np.diff(np.append(begin, len(order))))
        own, at = row[known], start[known]
        first = np.append(True, (np.diff(own) != 0) | (np.diff(at) != 1))[:len(at)]
        last = np.append(first[1:], True)[:len(at)]
        row, stretches = np.concatenate((row[~known], own[first])), int(first.sum())
        spread = mixed(np.arange(stretches, dtype=np.uint64)).view(np.int64)  # these rows go anywhere
        take = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [ids.take(take), copies.take(take), pa.array(np.concatenate((start[~known], at[first])), pa.int32()),
             pa.array(np.concatenate((start[~known], at[last])) + 1, pa.int32()),
             pa.array(np.concatenate((window[~known], spread))), pa.array(np.concatenate((check[~known], spread))),
             pa.array(np.arange(len(row)) >= len(row) - stretches)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, before, n = sketch.value, ([], [], [], [], []), 0, 0
        for batch in batches:
            held[0].append(batch.column(0))
            held[1].append(batch.column(1))
            for i, text in enumerate(batch.column(2).cast(pa.binary()), before):
                cut = units.cut(text.as_py() or b"")
                anchor = anchors(cut, units.gram, units.window)
                first = heads(anchor)
                if not len(first):
                    continue
                chosen = np.repeat(seems_repeated(anchor[first], bits), np.diff(np.append(first, len(anchor))))
                at = np.flatnonzero(chosen)
                if len(at):
                    held[2].append(np.full(len(at), i))
                    held[3].append(at)
                    held[4].append(np.stack((run_hashes(cut, units.window)[at],
                                             run_hashes(mixed(cut), units.window, CHECK_BASE)[at])).view(np.int64))
                    n += len(at)
            before += len(batch)
            if n >= CHUNK:
                yield flush(*held)
                held, before, n = ([], [], [], [], []), 0, 0
        if n:
            yield flush(*held)

    return run


def repeated_windows(docs: DataFrame, units: Units) -> DataFrame:
    """``doc_id, copy, spans``: where windows begin that also begin in a document with a smaller id.

    ``docs`` has ``doc_id``, ``copy`` (a checksum that tells rows with the same
    id apart) and ``text``. A span holds the first start and the one after the
    last. Windows are the same if two independent 64-bit hashes are. Only
    documents with such windows have a row. Null texts have no windows, and
    rows with a null id neither lose windows nor count as earlier.
    """
    docs = docs.select("doc_id", "copy", "text").filter(F.col("doc_id").isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, units))
    schema = StructType([docs.schema["doc_id"], docs.schema["copy"], StructField("start", IntegerType()),
                         StructField("stop", IntegerType()), StructField("window", LongType()),
                         StructField("check", LongType()), StructField("known", BooleanType())])
    windows = docs.mapInArrow(_candidates(units, sketch, to_arrow_schema(schema)), schema)
    first = F.min(F.when(~F.col("known"), F.col("doc_id"))).over(Window.partitionBy("window", "check"))
    return (windows.withColumn("first", first).filter(F.col("known") | (F.col("first") < F.col("doc_id")))
            .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def covered(starts: np.ndarray, stops: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that begins at one of ``starts`` or after it, before its ``stops``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops + (window - 1), -1)
    return np.cumsum(change)[:n] > 0
