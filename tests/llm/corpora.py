"""Small document tables for the tests, odd rows included. All texts are made up."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \t\n", "x", "\0", "é", "😀 " * 70, "a" * 3000, "same line\n" * 90]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    stems = ["".join(random.Random(i).choices("abcdeghilmnorstuvé", k=3 + i % 6)) for i in range(vocabulary)]
    return " ".join(draw.choice(stems) for _ in range(words))


def sample_texts() -> list[str | None]:
    """Unrelated texts, exact and near copies, shared passages and odd rows."""
    texts = [prose(i, 30 + 17 * i) for i in range(12)]
    texts += [texts[3], texts[7], texts[7]]
    texts += [texts[5].replace(" ", "  ", 1), texts[8] + " end", "Start " + texts[8]]
    passage = prose(99, 64)
    texts += [f"{prose(50 + i, 20)} {passage} {prose(70 + i, 25)}" for i in range(4)]
    return [*texts, *ODD_TEXTS, *ODD_TEXTS]


def documents(spark, texts=None):
    """``doc_id, text`` with ids counted from 0."""
    texts = sample_texts() if texts is None else texts
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
