"""How far the word use of each source lies from that of the other sources of its language.

Word counts become chances in fixed point, so every figure is an exact integer.
Two sources are compared over all words that their language keeps, most of
which a small source never uses. The comparison is therefore a sparse product
by rows: a source scatters its own words through an index from words to the
sources that use them, into one dense accumulator with a cell for every other
source. Words that only one side uses, or neither, are settled from the chance
that an absent word has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.sinks import write_and_read

SCALE = 1_000_000_000
# Upper-case ASCII letters to lower case, bytes of other scripts as they are, anything else to a space.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Distinct words that a task counts before it hands them over.
HELD = 400_000
# Entries of the word index that are compared at a time.
BLOCK = 1_000_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()),
                    ("docs", pa.int64())])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition function: ``lang, source, text`` to how often each group uses a word, and in how many documents."""

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            size = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size),
                 pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()),
                 pa.array(map(holders[lang, source].__getitem__, found), pa.int64())], schema=COUNTS)

    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(2)), batch.column(2).cast(pa.binary())):
            words, group = (text.as_py() or b"").translate(LETTERS).split(), (lang.as_py(), source.as_py())
            uses[group].update(words)
            holders[group].update(set(words))
        if sum(map(len, uses.values())) >= HELD:
            yield from flush()
            uses, holders = defaultdict(Counter), defaultdict(Counter)
    yield from flush()


def chance(n: Column | str, total: Column | str, vocabulary: Column | str) -> Column:
    """The smoothed share of ``n`` uses among ``total`` in billionths, rounded down, plus one; 1 without a vocabulary."""
    n, total, vocabulary = (F.col(c) if isinstance(c, str) else c for c in (n, total, vocabulary))
    uses = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.coalesce(F.call_function("div", uses, F.nullif(total + 2 * vocabulary, F.lit(0)).cast("decimal(20,0)")),
                      F.lit(0)) + 1


def divergence(p, q):
    """Squared difference of two chances over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def compare_sources(block: pa.Table) -> pa.Table:
    """Divergence of every two sources of one language over the words of one block.

    Rows without a word name the sources, with the chance ``p`` of a word that
    they do not use; the others are the index from words to sources. Sums stay
    below 2**53, so they are exact as floating-point weights too.
    """
    named = pc.is_null(block["term"])
    sources, absent = (block.filter(named)[c].combine_chunks() for c in ("source", "p"))
    absent, size = absent.to_numpy(), len(sources)
    index = block.filter(pc.invert(named))
    term = index["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, p = term[order], index["p"].to_numpy()[order]
    owner = pc.index_in(index["source"].combine_chunks(), sources).to_numpy()[order]
    begin = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    total, alone = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
    by_owner = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[by_owner], np.arange(size + 1))
    for one in range(size):
        own = by_owner[edges[one]:edges[one + 1]]
        neither = divergence(absent[one], absent)
        values, times = np.unique(p[own], return_counts=True)
        for value, n in zip(values, times):  # as if no other source used these words
            alone[one] += n * (divergence(value, absent) - neither)
        first, many = begin[term[own]], begin[term[own] + 1] - begin[term[own]]
        at = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
        peer, here, there = owner[at], np.repeat(p[own], many), p[at]
        shared = (divergence(here, there) - divergence(here, absent[peer]) - divergence(absent[one], there)
                  + neither[peer])
        total[one] = (len(begin) - 1) * neither + np.bincount(peer, shared, size).astype(np.int64)
    total += alone + alone.T
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": pa.repeat(block["lang"][0], len(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": total[one, other]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, block: int = BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    ``docs`` has ``text, lang, source``; nulls count as empty and other columns
    are ignored. A language keeps the words that at least ``min_docs`` of its
    documents hold. Part ``pair`` has every other source of the language with
    the divergence over all kept words; part ``term`` has the ``top_terms``
    words that the source uses more than the language as a whole. Ranks start
    at 1 for the highest value, ties in the order of their UTF-8 bytes. A
    language without kept words has pairs of value 0, one with a single source
    no pairs, and an empty table no rows. A task holds one number for every
    two sources of a language, which are also the rows returned.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    word = Window.partitionBy("lang", "term")
    counts = (docs.mapInArrow(count_words, "lang string, source string, term binary, n bigint, docs bigint")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .select("lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("held"),
                      (F.col("source") == F.min("source").over(word)).alias("first")))
    kept = write_and_read(counts.filter(F.col("held") >= min_docs).drop("held"), "kept_words")

    lang = Window.partitionBy("lang")
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"),
                                              F.count(F.lit(1)).alias("entries"))
    groups = write_and_read(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0)
        .select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"),
                F.sum("terms").over(lang).alias("vocabulary"),
                F.expr(f"int(1 + sum(entries) OVER (PARTITION BY lang) div {int(block)})").alias("blocks")), "word_groups")

    placed = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", chance("n", "total", "vocabulary").alias("p"),
        chance("lang_n", "lang_total", "vocabulary").alias("q"),
        F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    terms = _ranked(placed.filter(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value")), "term").filter(F.col("rank") <= top_terms)

    named = groups.select("lang", "source", F.lit(None).cast("binary").alias("term"),
                          chance(F.lit(0), "total", "vocabulary").alias("p"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (placed.select(*named.columns).unionByName(named).groupBy("lang", "block")
             .applyInArrow(compare_sources, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return _ranked(pairs, "pair").unionByName(terms)
