"""Repeated passages and strings against a brute-force search, and the run-length index against a dictionary."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, prose, sample_texts

from panelkit.llm import repeats, run_length_index
from panelkit.llm.run_length_index import earliest_holders
from panelkit.llm.substring_dedup import remove_repeated_passages, remove_repeated_strings


def without_repeats(rows, units, joiner):
    """``(units, removed, runs, kept)`` of each row by comparing every window."""
    first = {}
    for doc, text in rows:
        parts = units(text)
        for i in range(len(parts) - 49):
            window = tuple(parts[i:i + 50])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in rows:
        parts = units(text)
        gone = [False] * len(parts)
        for i in range(len(parts) - 49):
            if first[tuple(parts[i:i + 50])] < doc:
                gone[i:i + 50] = [True] * 50
        kept = joiner([p for p, g in zip(parts, gone) if not g])
        out.append((doc, len(parts), sum(gone), sum(k for k, _ in groupby(gone)), kept))
    return sorted(out)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_match_brute_force(spark):
    rows = list(enumerate(sample_texts()))
    got = sorted((r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept).decode())
                 for r in remove_repeated_passages(documents(spark)).collect())
    expected = without_repeats(rows, words, " ".join)
    assert got == expected
    assert sum(r[2] for r in expected) > 500


def test_different_windows_with_one_hash_are_told_apart(spark):
    # The unit "x" is made up so that "x b" has the same first hash as "a c".
    values = {b"a": 11, b"b": 5, b"c": 7}
    values[b"x"] = (11 + (7 - 5) * repeats.BASE) % (1 << 64)

    def cut(text):
        return np.array([values[w] for w in text.split()], np.uint64)

    assert repeats.run_hashes(cut(b"a c"), 2) == repeats.run_hashes(cut(b"x b"), 2)
    docs = spark.createDataFrame([(1, 0, "a c"), (2, 0, "x b"), (3, 0, "a c")], "doc_id long, copy long, text string")
    found = repeats.repeated_windows(docs, repeats.Units(cut, gram=2, window=2)).collect()
    assert [r.doc_id for r in found] == [3]


@pytest.mark.parametrize("crowded", [10_000, 5])
def test_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(run_length_index, "CROWDED", crowded)
    rows = list(enumerate(sample_texts()))
    got = sorted((r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeated_strings(documents(spark)).collect())
    assert got == without_repeats(rows, lambda t: (t or "").encode(), bytes)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_repeated_ids_null_ids_and_empty_tables(spark, remove):
    long, short = prose(1, 80), prose(2, 5)
    docs = spark.createDataFrame([(1, long, "a"), (1, short, "b"), (2, long, "c"), (None, long, "d")],
                                 "doc_id long, text string, START string")
    got = sorted(((r.doc_id or 0), r.n_units, r.n_removed) for r in remove(docs).collect())
    size = 80 if remove is remove_repeated_passages else len(long.encode())
    less = 5 if remove is remove_repeated_passages else len(short.encode())
    assert got == [(0, size, 0), (1, less, 0), (1, size, 0), (2, size, size)]
    assert remove(docs.limit(0)).collect() == []


def test_index_finds_the_earliest_holder_of_every_window():
    draw = random.Random(5)
    source = [bytes(draw.choices(b"ab\0 c", k=200)) for _ in range(3)]
    pieces = list({draw.choice(source)[a:a + draw.randrange(50, 77)] for a in draw.choices(range(120), k=80)})
    holders = np.array(draw.choices(range(30), k=len(pieces)))
    first = {}
    for piece, holder in zip(pieces, holders.tolist()):
        for i in range(len(piece) - 49):
            first[piece[i:i + 50]] = min(holder, first.get(piece[i:i + 50], holder))
    found = earliest_holders(pieces, holders)
    for row, piece in zip(found, pieces):
        assert [first[piece[i:i + 50]] for i in range(len(piece) - 49)] == row[:len(piece) - 49].tolist()


def test_an_index_takes_few_pieces_at_a_time(monkeypatch):
    sizes = []
    monkeypatch.setattr(run_length_index, "held_earlier", lambda block: sizes.append(len(block)))
    n = 10_000
    pieces = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([b"%050d" % i for i in range(n)]),
                                         pa.array([1] * n), pa.array([2] * n)], schema=run_length_index.PIECES)
    list(run_length_index._search(run_length_index.CROWDED)(iter([pieces])))
    assert sum(sizes) == n
    assert max(sizes) <= run_length_index.BLOCK + run_length_index.STEP
