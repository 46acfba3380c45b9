"""Toxic passages found by a linear-chain conditional random field over the words of a text.

Every word has one of two tags, clean or toxic. The field scores a word by its
spelling and the step from the tag before it, and the forward-backward
recursion turns these scores into the chance that each word is toxic. A
document's score and its offending passages are read off these chances.

Labels say whether a document is toxic, not which words are. Training words
are therefore labelled first: in a toxic document, those whose spelling keeps
to toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import batch_function
from panelkit.sources.sinks import write_and_read

WORD = re.compile(r"[^\W\d_]+")
# Beginnings of a word, in letters, that are features beside the whole word.
STEMS = (4, 5, 6, 7, 8)
# Documents of the sample that a feature needs to get a weight.
SHARED = 4
SCHEMA = "score double, spans array<struct<start:int,stop:int,chance:double>>"
# Distinct words whose scores a task keeps at hand.
REMEMBERED = 1_000_000


def features(word: str) -> list[int]:
    """Features of a word as 32-bit hashes: itself, and its beginnings (the whole word again where it is shorter)."""
    word = word.lower()
    return [xxhash.xxh32_intdigest(f"{n}{word[:n or None]}") for n in (0, *STEMS)]


@dataclass(frozen=True)
class Tagger:
    """Known features in order and their weights for the toxic tag, and log weights of the step from one tag to the next."""

    features: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


def products(a: np.ndarray) -> np.ndarray:
    """Running products along the first axis of 2 x 2 matrices, each scaled to a sum of one."""
    out = np.empty_like(a)
    out[0] = a[0]
    for i in range(1, len(a)):
        (p, q), (r, s) = out[i - 1]
        (e, f), (g, h) = a[i]
        now = out[i]
        now[0, 0], now[0, 1], now[1, 0], now[1, 1] = p * e + q * g, p * f + q * h, r * e + s * g, r * f + s * h
        now /= now.sum(axis=(0, 1))
    return out


def forward(a: np.ndarray) -> np.ndarray:
    """Shares of both tags at every place of a chain of 2 x 2 ``a[:, :, place]``, from the places before it.

    The chain is folded into rows that advance side by side; then each row
    takes over where the one before it ended.
    """
    n = a.shape[2]
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.concatenate((a, np.broadcast_to(np.eye(2)[:, :, None], (2, 2, rows * width - n))), axis=2)
    within = products(np.ascontiguousarray(padded.reshape(2, 2, rows, width).transpose(3, 0, 1, 2)))
    entry, (x, y) = np.empty((2, rows)), (0.5, 0.5)
    for row, (p, q, r, s) in enumerate(within[-1].reshape(4, rows).T.tolist()):
        entry[:, row] = x, y
        x, y = x * p + y * r, x * q + y * s
        x, y = x / (x + y), y / (x + y)
    out = (within * entry[:, None]).sum(axis=1).transpose(1, 2, 0).reshape(2, -1)[:, :n]
    return out / out.sum(axis=0)


def chances(scores: np.ndarray, begins: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each word is toxic, and expected number of steps between tags, for several texts in a row.

    ``begins`` are the places of the texts' first words, where no step counts.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    a = np.repeat(np.exp(steps)[:, :, None], len(scores), axis=2)
    a[:, :, begins] = 1.0
    a[:, 1] *= np.exp(np.clip(scores, -30, 30))
    ahead = forward(a)
    # Backwards, a place sees the step to the next word; behind the last word both tags weigh the same.
    back = np.concatenate((a[:, :, 1:], np.ones((2, 2, 1))), axis=2)[:, :, ::-1].transpose(1, 0, 2)
    behind = forward(np.ascontiguousarray(back))[:, ::-1]
    both = ahead * behind
    pairs = ahead[:, None, :-1] * a[:, :, 1:] * behind[None, :, 1:]
    pairs /= pairs.sum(axis=(0, 1))
    inner = np.ones(len(scores), bool)
    inner[begins] = False
    return both[1] / both.sum(axis=0), pairs[:, :, inner[1:]].sum(axis=2)


def _spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition function: ``text, toxic`` to the number of toxic and clean documents with each feature."""
    seen = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic].update({f for word in set(WORD.findall(text)) for f in features(word)})
    found = seen[0] | seen[1]
    yield pa.record_batch([pa.array(found, pa.int64()), *(pa.array([n[f] for f in found], pa.int64()) for n in seen[::-1])],
                          ["feature", "toxic", "clean"])


def _settings(wanted: np.ndarray):
    """Partition function: ``text, toxic`` to every wanted feature and the words around it, in toxic documents."""
    wanted = set(wanted.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, known = set(), {}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORD.findall(text) if toxic else []
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    if word not in known:
                        known[word] = wanted.intersection(features(word))
                    if known[word]:
                        met.update((f, f"{before} {after}") for f in known[word])
        feature, around = zip(*met) if met else ((), ())
        yield pa.record_batch([pa.array(feature, pa.int64()), pa.array(around, pa.string())], ["feature", "around"])

    return run


def surprise(toxic, clean, share: float):
    """Log-likelihood ratio, doubled, of so many toxic and clean documents against the ``share`` of toxic ones."""
    both = toxic + clean
    return 2 * (toxic * np.log(toxic / (both * share)) + clean * np.log(np.maximum(clean, 1) / (both * (1 - share))))


def known_features(sample: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that ``SHARED`` or more documents of the sample have, and those of them that tell toxic documents.

    The latter are hardly ever in clean documents, and too often in toxic ones for chance. The more features there are, the more it takes to rule out chance. A toxic
    word turns up between ever new words, while copies of a text repeat all of
    its words in the same setting: a feature therefore counts once for every
    setting, and is left out where settings are few for its documents.
    """
    texts, share = sample.select("text", "toxic"), toxic / (toxic + clean)
    every = write_and_read(texts.mapInArrow(_spelling, "feature bigint, toxic bigint, clean bigint").groupBy("feature")
                           .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
                           .filter(F.col("a") + F.col("b") >= SHARED), "toxicity_features")
    shared = np.sort(every.select("feature").toPandas()["feature"].to_numpy())
    least = 2 * np.log(max(1, len(shared)))
    counts = every.filter((F.col("a") > 1) & (F.col("a") / toxic > 50 * F.col("b") / clean)).toPandas()
    counts = counts[surprise(counts.a, counts.b, share) >= least].set_index("feature")
    settings = (texts.mapInArrow(_settings(counts.index.to_numpy()), "feature bigint, around string")
                .distinct().groupBy("feature").count().toPandas().set_index("feature")["count"]).reindex(counts.index).fillna(1)
    own = np.minimum(counts.a, settings)
    return shared, counts.index[(surprise(own, counts.b, share) >= least) & (3 * own >= counts.a)].to_numpy()


PACKED = "features binary, words binary, labels binary, begins binary"


def _packed(shared: np.ndarray, telling: np.ndarray):
    """Partition function: labelled texts to arrays: features of the distinct words, the words, their tags, the texts' begins.

    Features are places in ``shared``, one behind its end for any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, telltale = {}, set(telling.tolist())
        rows, toxic_word, words, labels, begins, n = [], [], [], [], [], 0
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = WORD.findall(text)
                for word in found:
                    if word not in known:
                        known[word] = len(rows)
                        rows.append(features(word))
                        toxic_word.append(not telltale.isdisjoint(rows[-1]))
                if found:
                    words.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                    labels.append(np.array(toxic_word)[words[-1]] & bool(toxic))
                    begins.append(n)
                    n += len(found)
        if n:
            rows = np.array(rows, np.int64)
            place = np.searchsorted(shared, rows)
            place[np.append(shared, -1)[place] != rows] = len(shared)
            arrays = (place.astype(np.int32), np.concatenate(words), np.concatenate(labels), np.array(begins, np.int64))
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in arrays],
                                  ["features", "words", "labels", "begins"])

    return run


def _gradient(weights: np.ndarray, steps: np.ndarray):
    """Partition function: packed texts to the slope of their log likelihood, by feature and by step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.to_pylist():
                rows = np.frombuffer(packed["features"], np.int32).reshape(-1, 1 + len(STEMS))
                words, labels = np.frombuffer(packed["words"], np.int32), np.frombuffer(packed["labels"], bool)
                begins = np.frombuffer(packed["begins"], np.int64)
                chance, expected = chances(np.append(weights, 0.0)[rows].sum(axis=1)[words], begins, steps)
                by_word = np.bincount(words, labels - chance, len(rows))
                slope = np.bincount(rows.ravel(), np.repeat(by_word, rows.shape[1]), len(weights) + 1)[:-1]
                inner = np.ones(len(words), bool)
                inner[begins] = False
                seen = np.bincount((2 * labels[:-1] + labels[1:])[inner[1:]], minlength=4).reshape(2, 2)
                yield pa.record_batch([pa.array([slope.astype(np.float32).tobytes()]),
                                       pa.array([(seen - expected).tobytes()])], ["weights", "steps"])

    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, int, int]:
    """``text, toxic`` of about ``per_label`` documents of each label, by a hash of their id, and both numbers."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    n = dict(known.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, per_label / max(1, n.get(1, 0))).otherwise(per_label / max(1, n.get(0, 0)))
    drawn = write_and_read(known.filter(draw < share), "toxicity_labels")
    sample = write_and_read(docs.filter(F.col("text").isNotNull()).join(drawn, "doc_id").select("text", "toxic")
                            .repartition(4), "toxicity_sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    return sample, sizes.get(1, 0), sizes.get(0, 0)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000, rounds: int = 30, rate: float = 0.5,
          penalty: float = 0.05) -> Tagger | None:
    """Fit the field on labelled documents (``doc_id, text`` and ``doc_id, toxic``).

    The sample has about ``per_label`` documents of each label however large
    the tables are. Every round adds up the slopes of all its texts in Spark
    and moves each weight by its own step size. Without toxic documents, or
    without clean ones, there is nothing to learn and the result is None.
    """
    sample, toxic, clean = labelled_sample(docs, labels, per_label)
    if not toxic or not clean:
        return None
    shared, telling = known_features(sample, toxic, clean)
    packed = write_and_read(sample.mapInArrow(_packed(shared, telling), PACKED), "toxicity_words").cache()
    values = np.zeros(len(shared) + 4)
    values[-4:] = 0.0, -2.0, -1.0, 0.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    try:
        for i in range(1, rounds + 1):
            now = _gradient(values[:-4].astype(np.float32), values[-4:].reshape(2, 2))
            slope = -penalty * values
            for part in packed.mapInArrow(now, "weights binary, steps binary").collect():
                slope[:-4] += np.frombuffer(part["weights"], np.float32)
                slope[-4:] += np.frombuffer(part["steps"])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            values = values + rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-3)
    finally:
        packed.unpersist()
    return Tagger(shared, values[:-4].astype(np.float32), values[-4:].reshape(2, 2))


class WordScores(dict):
    """Score of every word met so far, worked out when it is first asked for."""

    def __init__(self, tagger: Tagger):
        self.weights = dict(zip(tagger.features.tolist(), tagger.weights.tolist()))

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


def passages(text: str, chance: np.ndarray, least: float) -> list[dict]:
    """Stretches of neighbouring words that are toxic with a chance of ``least`` or more, in code points."""
    spans, before = [], -2
    bad = set(np.flatnonzero(chance >= least).tolist())
    for i, word in enumerate(WORD.finditer(text)) if bad else ():
        if i in bad:
            if before == i - 1:
                spans[-1] |= {"stop": word.end(), "chance": max(spans[-1]["chance"], float(chance[i]))}
            else:
                spans.append({"start": word.start(), "stop": word.end(), "chance": float(chance[i])})
            before = i
    return spans


def judge(tagger: Tagger | None, least: float = 0.5):
    """Function from texts to their scores and toxic passages."""
    scores = WordScores(tagger) if tagger else None

    def run(texts: list[str | None]) -> list[dict]:
        words = [WORD.findall(text or "") for text in texts]
        if tagger is None:
            return [{"score": 0.0, "spans": []} for _ in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        found = np.fromiter((scores[w] for one in words for w in one), np.float64, int(ends[-1]))
        chance, _ = chances(found, (ends - sizes)[sizes > 0], tagger.steps)
        out = []
        for text, end, size in zip(texts, ends.tolist(), sizes.tolist()):
            own = chance[end - size:end]
            out.append({"score": float(-np.expm1(np.log1p(-np.minimum(own, 1 - 1e-12) ** 2).sum())),
                        "spans": passages(text, own, least) if size else []})
        return out

    return run


def toxicity(text: Column | str, tagger: Tagger | None) -> Column:
    """Struct column ``score, spans`` of a text column.

    The score is the chance that some word is toxic, each word counting with
    the square of its own chance, so that many faint doubts in a long text add
    up to little. A span is a toxic passage with its start, its end (exclusive)
    and the highest chance in it. Null texts and texts without a letter have
    score 0 and no spans, and so has every text without a tagger.
    """
    return batch_function(lambda: judge(tagger), SCHEMA)(text)


def score_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``docs``, from its whole text alone; other columns are ignored."""
    return docs.select("doc_id", toxicity("text", tagger).alias("r")).select("doc_id", "r.score", "r.spans")
