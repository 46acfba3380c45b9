"""Byte-level byte-pair encoding of whole texts, merged many pieces at a time in numpy matrices.

Pieces of similar length form one matrix, a row of token ids each. In every
round each row merges its leftmost pair of lowest rank, found through a hash
table of mergeable pairs, and rows without such a pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.texts import batch_function

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pieces above this many bytes merge one by one through a heap: a matrix costs the square of its width.
LONGEST_ROW = 256
# Matrix cells worked on at a time, and distinct pieces a task remembers.
CELLS = 1 << 20
REMEMBERED = 600_000
# Characters split into pieces before their new pieces are merged together.
TOGETHER = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and a hash table from a pair of ids to the id of their merged token."""

    tokens: list[bytes]
    keys: np.ndarray
    values: np.ndarray
    shift: int

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id (which is the rank) of each merged pair, ``NONE`` where a pair is no token."""
        pairs = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = ((pairs * MULTIPLIER) >> np.uint64(self.shift)).astype(np.int64)
        found = self.keys[slots]
        out = np.where(found == pairs, self.values[slots], NONE)
        open_ = np.flatnonzero((found != pairs) & (found != EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            out[open_] = np.where(found == pairs[open_], self.values[slots[open_]], NONE)
            open_ = open_[(found != pairs[open_]) & (found != EMPTY)]
        return out


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Every way to split a token into two other tokens is a mergeable pair."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t))
             if t[:i] in ranks and t[i:] in ranks}
    bits = max(4, (4 * len(pairs)).bit_length())
    keys, values = np.full(1 << bits, EMPTY), np.full(1 << bits, NONE)
    for pair, rank in pairs.items():
        slot = (pair * int(MULTIPLIER) & (2**64 - 1)) >> (64 - bits)
        while keys[slot] != EMPTY:
            slot = (slot + 1) & ((1 << bits) - 1)
        keys[slot], values[slot] = pair, rank
    return Vocabulary(tokens, keys, values, 64 - bits)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``<base64 token> <rank>``; a file of megabytes, read on the Spark driver."""
    lines = spark.sparkContext.textFile(path).collect() if "://" in path else open(path, encoding="ascii")
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """Merge each row of a matrix of token ids padded with -1; returns every row's ids as little-endian bytes."""
    done = [b""] * len(ids)
    rows, lengths = np.arange(len(ids)), (ids >= 0).sum(axis=1)

    def ranks_at(ids: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        ok = (col >= 0) & (col + 1 < lengths[row])
        out = np.full(len(row), NONE)
        out[ok] = vocabulary.merged(ids[row[ok], col[ok]], ids[row[ok], col[ok] + 1])
        return out

    width = ids.shape[1]
    cells = np.indices((len(ids), width - 1)).reshape(2, -1) if width > 1 else np.zeros((2, 0), int)
    ranks = ranks_at(ids, *cells).reshape(len(ids), max(width - 1, 0))
    ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE)
    while len(ids):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(ids)), at]
        ended = best == NONE
        raw, step = ids[ended].astype("<u4").tobytes(), 4 * ids.shape[1]
        for i, (row, n) in enumerate(zip(rows[ended].tolist(), lengths[ended].tolist())):
            done[row] = raw[i * step:i * step + 4 * n]
        keep = ~ended
        ids, ranks, rows, lengths, at, best = ids[keep], ranks[keep], rows[keep], lengths[keep], at[keep], best[keep]
        if not len(ids):
            break
        row = np.arange(len(ids))
        ids[row, at] = best
        # Close the gap behind the merged pair: everything right of it moves one cell left.
        moved = np.arange(ids.shape[1] - 1) > at[:, None]
        ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
        ranks[:, :-1] = np.where(moved | (np.arange(ids.shape[1] - 1) == at[:, None]), ranks[:, 1:], ranks[:, :-1])
        lengths = lengths - 1
        ids, ranks = ids[:, :lengths.max()], ranks[:, :lengths.max()]
        ranks[:, -1] = NONE
        for col in (at - 1, at):
            inside = np.flatnonzero((col >= 0) & (col < ranks.shape[1]))
            ranks[inside, col[inside]] = ranks_at(ids, inside, col[inside])
    return done


def merge_long(piece: bytes, single: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge one long piece with a heap of pairs: the same order as the matrix, lowest rank and then leftmost."""
    ids = single[np.frombuffer(piece, np.uint8)]
    ranks = vocabulary.merged(ids[:-1], ids[1:])
    heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NONE)]
    heapify(heap)
    ids, n = ids.tolist(), len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def rank(i: int) -> int:
        if i < 0 or after[i] >= n:
            return int(NONE)
        return int(vocabulary.merged(np.array([ids[i]]), np.array([ids[after[i]]]))[0])

    live = {i: r for r, i in heap}
    while heap:
        r, i = heappop(heap)
        if live.get(i) != r:
            continue
        gone = after[i]
        ids[i], ids[gone], after[i] = r, -1, after[gone]
        live.pop(gone, None)
        if after[i] < n:
            before[after[i]] = i
        for j in (before[i], i):
            if (new := rank(j)) != NONE:
                live[j] = new
                heappush(heap, (new, j))
            else:
                live.pop(j, None)
    return np.array([t for t in ids if t >= 0], np.int32)


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary, known: dict[bytes, int]) -> dict[bytes, bytes]:
    """The token ids of each distinct piece as little-endian 32-bit integers."""
    single = np.array([known[bytes([b])] for b in range(256)], np.int32)
    out = {p: np.uint32(known[p]).tobytes() for p in pieces if p in known}
    buckets: dict[int, list[bytes]] = {}
    for p in pieces:
        if len(p) > LONGEST_ROW and p not in out:
            out[p] = merge_long(p, single, vocabulary).astype("<u4").tobytes()
        elif p not in out:
            buckets.setdefault((len(p) + 3) // 4 * 4, []).append(p)
    for width, bucket in buckets.items():
        step = max(1, CELLS // width)
        for i in range(0, len(bucket), step):
            part = bucket[i:i + step]
            raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in part), np.uint8).reshape(-1, width)
            inside = np.arange(width) < np.fromiter(map(len, part), np.int64, len(part))[:, None]
            out.update(zip(part, merge_rows(np.where(inside, single[raw], np.int32(-1)), vocabulary)))
    return out


def encoder(vocabulary: Vocabulary):
    """Function from a list of texts to their token ids as little-endian bytes; null texts have none."""
    find = regex.compile(PATTERN).findall
    known = {t: i for i, t in enumerate(vocabulary.tokens) if t}
    memory: dict[str, bytes] = {}

    def encode(texts: list[str | None]) -> list[bytes]:
        out, at = [], 0
        while at < len(texts):
            split, chars = [], 0
            while at < len(texts) and chars < TOGETHER:
                split.append(find(texts[at] or ""))
                chars, at = chars + len(texts[at] or ""), at + 1
            if len(memory) > REMEMBERED:
                memory.clear()
            new = list(set().union(*split).difference(memory))
            raw = [p.encode("utf-8") for p in new]
            codes = encode_pieces(raw, vocabulary, known)
            memory.update(zip(new, map(codes.__getitem__, raw)))
            out += [b"".join(map(memory.__getitem__, pieces)) for pieces in split]
        return out

    return encode


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes of a sequence of token ids."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Array column with the token ids of a text column; empty for null and empty texts."""

    def make():
        encode = encoder(vocabulary)
        return lambda texts: [np.frombuffer(b, "<u4").astype(np.int32) for b in encode(texts)]

    return batch_function(make, "array<int>")(text)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", token_ids("text", vocabulary).alias("ids"))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Struct column ``n_tokens, ids_sha256, decoded_sha256``: encode each text, then decode its ids."""

    def make():
        encode = encoder(vocabulary)

        def digests(ids: bytes) -> tuple[int, str, str]:
            decoded = decode(np.frombuffer(ids, "<u4"), vocabulary)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return lambda texts: [digests(ids) for ids in encode(texts)]

    return batch_function(make, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")(text)
