"""Near-duplicate documents by SimHash fingerprints, found through shared neighbours in Hamming space.

Two fingerprints at most ``r`` bits apart have a common neighbour within
``r/2`` bits of each. So every fingerprint emits all variants within half the
radius, one shuffle brings equal variants together, and every collision is a
link. Documents with equal fingerprints are folded into one fingerprint first:
a variant is then shared by few fingerprints however many copies there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.texts import text_function
from panelkit.sources.sinks import write_and_read

SEED = 42
BITS = 64


def shingles(text: bytes | None, length: int) -> list[bytes]:
    """Runs of ``length`` words, ASCII lower-cased and space-joined; all words if there are fewer."""
    words = (text or b"").lower().split()
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(length)))))


def simhash(text: bytes | None, length: int) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words."""
    grams = shingles(text, length)
    if not grams:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), ">u8", len(grams))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of signed 64-bit fingerprints of a text column."""
    return text_function(lambda: lambda t: simhash(t, shingle_words), "long", as_bytes=True)(text)


def ball(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = (sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` joining all distinct values of ``prints.fingerprint`` up to ``max_distance`` bits apart.

    The fingerprints around one variant are joined to one of them, not pair by
    pair: those within the smaller half of the radius lie within the whole
    radius of every other, so the links connect exactly what all pairs would.
    """
    inner = max_distance // 2
    variants = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, ball(max_distance - inner)))).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                        (F.bit_count("mask") <= inner).alias("near")))
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.select("fingerprint", hub.alias("hub")).filter(F.col("hub") != F.col("fingerprint"))
            .filter(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_distance)
            .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Fingerprints link at ``max_distance`` or fewer differing bits;
    ``component_id`` is the smallest document id reachable over links, the
    document itself included. Null and empty texts have fingerprint 0 and
    link like any other. Repeated rows are returned as often as they occur;
    a null id never names a component unless the whole component lacks ids.
    """
    marked = write_and_read(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
                            "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(fingerprint_links(prints, max_distance), "a", "b")
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return (marked.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
