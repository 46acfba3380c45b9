"""The tagger's recursion against all taggings, and what it learns from made-up labelled texts."""

import random
from itertools import product

import numpy as np
import pytest
from corpora import prose

from panelkit.llm import toxicity


def every_tagging(scores, steps):
    chance, pairs, total = np.zeros(len(scores)), np.zeros((2, 2)), 0.0
    for tags in product((0, 1), repeat=len(scores)):
        weight = np.exp(np.dot(scores, tags) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
        total, chance = total + weight, chance + weight * np.array(tags)
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    return chance / total, pairs / total


@pytest.mark.parametrize("lengths", [[1], [2, 1, 1], [9, 4, 7]])
def test_chances_match_all_taggings(lengths):
    draw = np.random.default_rng(3)
    scores, steps = [draw.normal(0, 3, n) for n in lengths], draw.normal(size=(2, 2))
    chance, pairs = toxicity.chances(np.concatenate(scores), np.cumsum([0, *lengths[:-1]]), steps)
    plain = [every_tagging(s, steps) for s in scores]
    assert np.allclose(chance, np.concatenate([p[0] for p in plain]))
    assert np.allclose(pairs, sum(p[1] for p in plain))


def labelled(spark, n=320):
    """Made-up texts; the toxic third has two made-up insults, or words that begin like them."""
    draw, texts, labels = random.Random(1), [], []
    for i in range(n):
        words, toxic = prose(i, 30).split(), int(i % 3 == 0)
        for _ in range(2 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["Zwockel", "grumpfo", "grumpfia", "grumpfeln"]))
        texts.append(" ".join(words))
        labels.append((i, toxic))
    return (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
            spark.createDataFrame([*labels, (0, None), (9999, 1)], "doc_id long, toxic int"))


def test_tagger_finds_toxic_passages(spark):
    tagger = toxicity.train(*labelled(spark), rounds=20)
    texts = [None, "", " 12 !", prose(7001, 900), f"{prose(7002, 40)} zwockel, grumpfus {prose(7003, 40)}", "GRUMPFO"]
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in toxicity.score_documents(rows, tagger).collect()}
    assert [got[i].score for i in range(3)] == [0, 0, 0]
    assert got[3].score < 0.3 < min(got[4].score, got[5].score)
    assert [[texts[i][s.start:s.stop] for s in got[i].spans] for i in (3, 4, 5)] == [[], ["zwockel, grumpfus"], ["GRUMPFO"]]


def test_nothing_to_learn(spark):
    docs, labels = labelled(spark, 9)
    assert toxicity.train(docs, labels.filter("toxic = 0")) is None
    assert toxicity.train(docs.limit(0), labels) is None
    assert [r.score for r in toxicity.score_documents(docs, None).collect()] == [0.0] * 9
