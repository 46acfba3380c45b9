"""Benchmark passages in documents, reordered ones included, by greedy string tiling.

Runs of words that a document shares with a benchmark item are the seeds. For
items whose seeds cover enough of them, the longest common runs are marked one
after another, none overlapping, and the marked share of the item decides.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import text_function

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
NOT_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, Chinese and Japanese.
SPACELESS = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\u2fdf\u3005-\u3007"
             "\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaa7f\uf900-\ufaff"
             "\uff66-\uff9f")
SPACELESS_BEYOND = "\U0001aff0-\U0001b16f\U00020000-\U0003ffff"
# Punctuation, spaces and invisible signs beyond ASCII.
SEPARATORS = [c for c in map(chr, range(128, 0x20000))
              if unicodedata.category(c)[0] in "PZ" or unicodedata.category(c) in ("Cc", "Cf")]
# A class of characters up to U+FFFF is searched many times faster than one that goes beyond.
BEYOND = re.compile("[\U00010000-\U0010ffff]")
BETWEEN_WORDS = [re.compile(f"[{''.join(c for c in SEPARATORS if (c > '\uffff') == beyond)}]") for beyond in (False, True)]
SINGLE_CHARACTERS = [re.compile(f"[{ranges}]") for ranges in (SPACELESS, SPACELESS_BEYOND)]
# Bytes of benchmark text sent to the tasks at once; a larger benchmark takes more passes.
BLOCK_BYTES = 8 << 20
SCHEMA = "array<struct<item:int,coverage:double,tiles:int,longest:int>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words between spaces and punctuation; in scripts without spaces every character is a word."""
    text = (text or "").lower()
    if not text.isascii():
        for i in range(2 if BEYOND.search(text) else 1):
            text = SINGLE_CHARACTERS[i].sub(r" \g<0> ", BETWEEN_WORDS[i].sub(" ", text))
    return text.encode("utf-8", "replace").translate(NOT_WORDS).split()


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` ids, modulo 2**64."""
    if len(ids) < length:
        return np.zeros(0, np.uint64)
    powers, back = np.cumprod(np.full(len(ids), BASE)), np.cumprod(np.full(len(ids) - length + 1, INVERSE))
    sums = np.concatenate(([np.uint64(0)], np.cumsum((ids.astype(np.uint64) + np.uint64(1)) * powers)))
    return (sums[length:] - sums[:-length]) * back


def common_runs(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray,
                length: int) -> Iterator[tuple[int, int]]:
    """Starts in ``a`` and ``b`` of equal runs of ``length`` ids that are free in both."""

    def open_runs(ids, free):
        taken = np.concatenate(([0], np.cumsum(~free)))
        at = np.flatnonzero(taken[length:] == taken[:-length]) if len(ids) >= length else np.zeros(0, int)
        return at, run_hashes(ids, length)[at]

    (at_a, hash_a), (at_b, hash_b) = open_runs(a, free_a), open_runs(b, free_b)
    starts: dict[int, list[int]] = {}
    shared = np.isin(hash_a, hash_b)
    for i, h in zip(at_a[shared].tolist(), hash_a[shared].tolist()):
        starts.setdefault(h, []).append(i)
    shared = np.isin(hash_b, hash_a)
    for j, h in zip(at_b[shared].tolist(), hash_b[shared].tolist()):
        for i in starts[h]:
            if np.array_equal(a[i:i + length], b[j:j + length]):
                yield i, j


def tile(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in item, start in text, length)``, longest first, none overlapping."""
    free_item, free_text, tiles, longest = np.ones(len(item), bool), np.ones(len(text), bool), [], len(item)
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:  # a common run of some length contains common runs of every smaller length
            middle = (low + high + 1) // 2
            if next(common_runs(item, text, free_item, free_text, middle), None):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        for i, j in common_runs(item, text, free_item, free_text, low):
            if free_item[i:i + low].all() and free_text[j:j + low].all():
                free_item[i:i + low] = free_text[j:j + low] = False
                tiles.append((i, j, low))
        longest = low
    return tiles


def scanner(items: list[str], shortest: int, threshold: float):
    """Function from a text to ``(item, coverage, tiles, longest tile)`` for each item it covers."""
    codes: dict[bytes, int] = {}
    tokens = [np.array([codes.setdefault(w, len(codes)) for w in words_of(t)], np.int64) for t in items]
    seeds = [run_hashes(t, shortest) for t in tokens]
    hashes = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]
    offset = np.concatenate([*[np.arange(len(s)) for s in seeds], np.zeros(0, int)])[order]

    def scan(text: str | None) -> list[tuple[int, float, int, int]]:
        words = words_of(text)
        if len(words) < shortest or not len(hashes):
            return []
        ids = np.fromiter(map(codes.get, words, UNKNOWN), np.int64, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids < 0)))
        runs = np.flatnonzero(unknown[shortest:] == unknown[:-shortest])
        if not len(runs):
            return []
        wanted = run_hashes(ids, shortest)[runs]
        first, last = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
        hit = np.flatnonzero(last > first)
        if not len(hit):
            return []
        n = last[hit] - first[hit]
        seed = np.repeat(first[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = np.repeat(runs[hit], n)
        found = []
        for item in np.unique(owner[seed]):
            own = owner[seed] == item
            length = len(tokens[item])
            covered = np.unique(offset[seed[own]][:, None] + np.arange(shortest))
            if len(covered) < threshold * length:
                continue
            # Only words under a seed can be tiled; a gap in the text stays a gap.
            kept = np.unique(place[own][:, None] + np.arange(shortest))
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            tiles = tile(tokens[item], np.insert(ids[kept], gaps, -2), shortest)
            coverage = sum(t[2] for t in tiles) / length
            if coverage >= threshold:
                found.append((int(item), coverage, len(tiles), tiles[0][2]))
        return found

    return scan


class _Unknown:
    """An endless supply of -1, the code of a word that no item has."""

    def __iter__(self):
        return self

    def __next__(self):
        return -1


UNKNOWN = _Unknown()


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The ``(item_id, text)`` rows of a benchmark in blocks of at most ``BLOCK_BYTES``, or of one longer item."""
    block, size = [], 0
    for item in benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).toLocalIterator():
        if block and size + len(item.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item.item_id, item.text))
        size += len(item.text)
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 5,
                            threshold: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, tiles, longest`` for every document that covers a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Tiles are runs of at least ``shortest`` words; an item counts
    when tiles cover ``threshold`` of its words, in any order. The benchmark is
    read in bounded blocks and each block is searched in one pass over the
    documents, without a shuffle. Null and empty texts and items shorter than
    ``shortest`` words match nothing; repeated rows and items match each time.
    """
    item_type = benchmark.schema["item_id"].dataType
    out = None
    for block in item_blocks(benchmark):
        texts = [text for _, text in block]
        found = text_function(lambda texts=texts: scanner(texts, shortest, threshold), SCHEMA)
        names = F.array(*[F.lit(i).cast(item_type) for i, _ in block]) if block else F.array(F.lit(None).cast(item_type))
        part = (docs.select("doc_id", found("text").alias("found")).filter(F.size("found") > 0)
                .select("doc_id", F.explode("found").alias("hit"))
                .select("doc_id", F.get(names, F.col("hit.item")).alias("item_id"), "hit.coverage", "hit.tiles",
                        "hit.longest"))
        out = part if out is None else out.unionByName(part)
    return out
