"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

Equal roots mean equal texts. Where roots differ, the branches that differ
lead to the edited section, paragraph and sentence. Everything is built from
SQL functions, so the work stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Each separator cuts the text at one level; joining the parts with it restores the text.
SECTION, PARAGRAPH, SENTENCE = "\n\n", "\n", "(?<=[.!?]) "
ROOT_DIGITS, BRANCH_DIGITS, LEAF_DIGITS = 64, 12, 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _node(children: Column, mark: str, digits: int) -> Column:
    """A node from its children: the digest of their digests, and their printed branches behind its own."""
    return _once(children, lambda nodes: _once(
        F.sha2(F.array_join(F.transform(nodes, lambda c: c["digest"]), ""), 256),
        lambda digest: F.struct(digest.alias("digest"), F.concat(
            F.lit(mark), F.substring(digest, 1, digits),
            F.array_join(F.transform(nodes, lambda c: c["branch"]), "")).alias("branch"))))


def _leaf(sentence: Column) -> Column:
    return _once(F.sha2(sentence, 256), lambda digest: F.struct(
        digest.alias("digest"), F.concat(F.lit(","), F.substring(digest, 1, LEAF_DIGITS)).alias("branch")))


def merkle_fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column; null counts as the empty text.

    The root's 64 hex digits come first, then the tree in reading order:
    ``/`` opens a section, ``;`` a paragraph and ``,`` a sentence, each with
    the first digits of its digest.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    sections = F.transform(F.split(text, SECTION), lambda s: _node(
        F.transform(F.split(s, PARAGRAPH), lambda p: _node(
            F.transform(F.split(p, SENTENCE), _leaf), ";", BRANCH_DIGITS)), "/", BRANCH_DIGITS))
    return _node(sections, "", ROOT_DIGITS)["branch"]


def leaves(fingerprint: Column | str) -> Column:
    """The distinct sentence digests of a fingerprint."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.array_distinct(F.regexp_extract_all(fingerprint, F.lit(",([0-9a-f]+)"), F.lit(1)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprints from 0 to 1: twice their shared sentences over all sentences of both."""
    a, b = leaves(a), leaves(b)
    return F.lit(2.0) * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def edited_paragraphs(old: Column | str, new: Column | str) -> Column:
    """Positions (from 0) of the paragraphs of ``new`` that ``old`` does not have; empty for equal roots."""
    old, new = (F.col(c) if isinstance(c, str) else c for c in (old, new))

    def branches(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(";([0-9a-f]+)"), F.lit(1))

    same = F.substring(old, 1, ROOT_DIGITS) == F.substring(new, 1, ROOT_DIGITS)
    changed = F.filter(F.transform(branches(new), lambda b, i: F.when(~F.array_contains(branches(old), b), i)),
                       lambda i: i.isNotNull())
    return F.when(same, F.array().cast("array<int>")).otherwise(changed)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", merkle_fingerprint("text").alias("fingerprint"))


def range_number(key: Column, starts: Column, size: int) -> Column:
    """How many of ``size`` ascending ``starts`` are not above ``key``, found by halving; 0 for a null key."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= key, at + step).otherwise(at))


def in_ranges(rows: DataFrame, key: str, size: int = 1000) -> DataFrame:
    """``rows`` with ``range__``, so that a row's follower in ascending order of ``key`` is in its own range.

    A range has about ``size`` rows (more beyond ten million rows, as there are
    at most 10,000 ranges), followed by a copy of the next range's first row;
    the very first row follows the last one. Copies are marked by ``copy__``
    and sort behind the other rows. Only keys are read to find the ranges, so
    wide rows move once, when a window sorts each range. Rows with a null key
    have a range of their own, whose last row has no follower.
    """
    kind = rows.schema[key].dataType
    count = min(10_000, 1 + rows.count() // size)
    found = (rows.select(key).filter(F.col(key).isNotNull()).repartitionByRange(count, key)
             .groupBy(F.spark_partition_id()).agg(F.min(key).alias("start")).orderBy("start").collect())
    starts = F.array(*[F.lit(r["start"]) for r in found]).cast(ArrayType(kind))
    placed = rows.withColumn("range__", range_number(F.col(key), starts, len(found)))
    before = F.when(F.col("range__") == 1, len(found)).otherwise(F.col("range__") - 1)
    begins = F.get(starts, F.col("range__") - 1) == F.col(key)
    homes = F.array_compact(F.array(F.struct(F.col("range__").alias("range__"), F.lit(False).alias("copy__")),
                                    F.when(begins, F.struct(before.alias("range__"), F.lit(True).alias("copy__")))))
    return placed.withColumn("home__", F.explode(homes)).select(*rows.columns, "home__.*")
