"""Removing passages that an earlier document holds as well, counted in words or in bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import run_length_index
from panelkit.llm.repeats import Units, covered, repeated_windows, word_units
from panelkit.llm.run_length_index import shared_strings
from panelkit.sources.sinks import write_and_read

WORDS = Units(word_units, gram=8, window=50)


def keep_words(text: bytes, gone) -> tuple[int, int, int, bytes]:
    """Words, removed words, removed runs, and the kept words joined by one space."""
    words = text.split()
    mask = gone(len(words))
    if mask is None:
        return len(words), 0, 0, b" ".join(words)
    return len(words), int(mask.sum()), runs(mask), b" ".join(compress(words, (~mask).tolist()))


def keep_bytes(text: bytes, gone) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs, and the kept bytes."""
    mask = gone(len(text))
    if mask is None:
        return len(text), 0, 0, text
    return len(text), int(mask.sum()), runs(mask), np.frombuffer(text, np.uint8)[~mask].tobytes()


def runs(gone: np.ndarray) -> int:
    """How many unbroken stretches are marked."""
    return int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def merge_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lists of spans in any order to lists of the unbroken stretches that they cover."""
    for lists in batches:
        rows = []
        for spans in lists:
            start, stop = (spans.values.field(k).to_numpy() for k in ("start", "stop"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(stop[order])
            begins = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            rows.append([{"start": a, "stop": b} for a, b in zip(start[begins].tolist(),
                                                                 reach[np.append(begins[1:], len(reach)) - 1].tolist())])
        yield pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))


def without_spans(docs: DataFrame, find: Callable[[DataFrame], DataFrame], window: int, keep, digest: bool) -> DataFrame:
    """``doc_id, n_units, n_removed, n_spans, kept`` of every row, once the windows that ``find`` reports are gone."""

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, found in zip(texts.cast(pa.binary()), spans):
                def gone(n, found=found):
                    if not found.is_valid:
                        return None
                    return covered(*(found.values.field(k).to_numpy() for k in ("start", "stop")), n, window)

                n, removed, stretches, left = keep(text.as_py() or b"", gone)
                rows.append((n, removed, stretches, hashlib.sha256(left).digest() if digest else left))
            yield pa.array(rows, type=result)

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    result = pa.struct([("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    judge = F.arrow_udf(apply, "n_units bigint, n_removed bigint, n_spans bigint, kept binary").asNondeterministic()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    merged = F.arrow_udf(merge_spans, "array<struct<start:int,stop:int>>")
    # Spans grow with the documents, so they are never broadcast.
    spans = write_and_read(find(docs).withColumn("spans", merged("spans")), "repeated_spans")
    return (docs.join(spans.hint("merge"), ["doc_id", "copy"], "left")
            .select("doc_id", judge("text", "spans").alias("r")).select("doc_id", "r.*"))


def remove_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Drop the words of every text that a passage of 50 words covers which an earlier document holds.

    Returns ``doc_id, n_units, n_removed, n_spans, kept`` for every row of
    ``docs`` (``doc_id``, ``text``). Earlier documents have a smaller id;
    passages are judged on the input, not on what is left. ``kept`` is the
    remaining text as bytes, or its SHA-256 with ``digest``. Null and empty
    texts keep nothing, rows with a null id lose nothing, and rows that repeat
    an id are judged each on its own text.
    """
    return without_spans(docs, lambda d: repeated_windows(d, WORDS), WORDS.window, keep_words, digest)


def remove_repeated_strings(docs: DataFrame, digest: bool = False) -> DataFrame:
    """As ``remove_repeated_passages``, for the bytes that shared strings of 50 bytes cover; ids are integers."""
    return without_spans(docs, shared_strings, run_length_index.WINDOW, keep_bytes, digest)
