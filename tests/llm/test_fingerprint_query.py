"""The fingerprint query on stored tables against a plain-Python version of its columns."""

import hashlib

import pytest
from corpora import documents, sample_texts

from panelkit.llm import merkle, queries


def leaves(text):
    parts = [s for section in text.split("\n\n") for line in section.split("\n") for s in split_sentences(line)]
    return {hashlib.sha256(p.encode()).hexdigest()[:8] for p in parts}


def split_sentences(line):
    out = [""]
    for i, c in enumerate(line):
        if c == " " and i and line[i - 1] in ".!?":
            out.append("")
        else:
            out[-1] += c
    return out


def likeness(a, b):
    a, b = leaves(a), leaves(b)
    return 2 * len(a & b) / (len(a) + len(b))


@pytest.mark.parametrize("texts, size", [(sample_texts(), 1000), (sample_texts(), 3), (["One. Two! Three"], 1000), ([], 1000)])
def test_fingerprints_of_neighbours(spark, tmp_path, monkeypatch, texts, size):
    whole = merkle.in_ranges
    monkeypatch.setattr(merkle, "in_ranges", lambda rows, key: whole(rows, key, size))
    documents(spark, texts).selectExpr("doc_id * doc_id AS doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    texts = [t or "" for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, after, half = got[i * i], texts[(i + 1) % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert row.near_edited == pytest.approx(likeness(text, edited)) and row.near_next == pytest.approx(likeness(text, after))
