"""Language identification in two steps: the language family, then the language within it.

Both steps vote over one-versus-one linear support vector machines on byte
trigrams. Families are told apart by machines trained on whole families, and
closely related languages by machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import text_function, with_fields
from panelkit.sources.sinks import write_and_read

UNDETERMINED = "und"
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
HASH_BITS = 15
# Letters read at a time, so that a very long text needs little memory.
BLOCK = 1 << 20
NOT_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
SCHEMA = "lang_pred string, score double"


def trigram_blocks(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the lower-cased text, all runs of non-letters read as one space."""
    raw = b" ".join((b"", *text.lower().encode("utf-8", "replace").translate(NOT_LETTERS).split(), b""))
    for i in range(0, len(raw) - 2, BLOCK):
        b = np.frombuffer(raw[i:i + BLOCK + 2], np.uint8).astype(np.uint32)
        yield ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def shares(text: str) -> SparseVector:
    """Share of each hashed trigram in the text, scaled so that a typical weight is near one."""
    counts = sum(np.bincount(codes, minlength=1 << HASH_BITS) for codes in trigram_blocks(text))
    at = np.flatnonzero(counts)
    return SparseVector(1 << HASH_BITS, at, SCALE * counts[at] / counts.sum())


SCALE = 100.0


@dataclass(frozen=True)
class Machine:
    """One linear machine: a positive margin means ``first``, a negative one ``second``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and the machines for families and for the languages of each family."""

    families: Mapping[str, tuple[str, ...]]
    between: Sequence[Machine]
    within: Sequence[Machine]


def group_families(langs: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The learned languages by family; one outside ``FAMILIES`` is a family of its own."""
    home = {lang: family for family, members in FAMILIES.items() for lang in members}
    out: dict[str, tuple[str, ...]] = {}
    for lang in sorted(langs):
        out[home.get(lang, lang)] = (*out.get(home.get(lang, lang), ()), lang)
    return out


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """``text, lang`` of about ``per_language`` labelled documents of each language, chosen by a hash of their id."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("text", "lang").limit(0)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.filter(draw < F.element_at(share, F.col("lang"))).select("text", "lang")


def train(docs: DataFrame, per_language: int = 1500, rounds: int = 30) -> LanguageModel:
    """Fit the machines on a sample of labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    The sample holds about ``per_language`` documents of each language however
    large the table is; rows without text, letters or label are not used.
    """
    vector = F.udf(lambda t: shares(t) if has_letter(t) else None, VectorUDT())
    rows = write_and_read(sample_labelled(docs, per_language).select("lang", vector("text").alias("features")),
                          "language_sample").filter(F.col("features").isNotNull()).coalesce(4).cache()
    try:
        families = group_families([r[0] for r in rows.select("lang").distinct().collect()])

        def machine(first: str, second: str, ours: Sequence[str], theirs: Sequence[str]) -> Machine:
            pair = rows.filter(F.col("lang").isin(*ours, *theirs)).select(
                "features", F.col("lang").isin(*ours).cast("double").alias("label"))
            fit = LinearSVC(maxIter=rounds, regParam=1e-3, standardization=False).fit(pair)
            return Machine(first, second, fit.coefficients.toArray().astype(np.float32), float(fit.intercept))

        between = [machine(a, b, families[a], families[b]) for a, b in combinations(families, 2)]
        within = [machine(a, b, [a], [b]) for langs in families.values() for a, b in combinations(langs, 2)]
        return LanguageModel(families, between, within)
    finally:
        rows.unpersist()


def vote(classes: Sequence[str], chance: Mapping[tuple[str, str], float]) -> tuple[str, float]:
    """The class with the highest mean chance against each other class; the first in order on ties."""
    if len(classes) == 1:
        return classes[0], 1.0
    mean = {a: sum(chance[a, b] for b in classes if b != a) / (len(classes) - 1) for a in classes}
    best = max(classes, key=mean.get)
    return best, mean[best]


def predictor(model: LanguageModel):
    """Function from a text to ``(language, score)``."""
    machines = [*model.between, *model.within]
    weights = (np.stack([m.weights for m in machines], axis=1) if machines
               else np.zeros((1 << HASH_BITS, 0), np.float32))

    def predict(text: str | None) -> tuple[str, float]:
        if not model.families or not has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(machines)), 0
        for codes in trigram_blocks(text):
            total += weights[codes].sum(axis=0, dtype=np.float64)
            n += len(codes)
        chance = {}
        for m, value in zip(machines, total * SCALE / n):
            p = 1.0 / (1.0 + np.exp(-2.0 * np.clip(value + m.intercept, -30, 30)))
            chance[m.first, m.second], chance[m.second, m.first] = p, 1.0 - p
        family, sure = vote(list(model.families), chance)
        lang, surer = vote(model.families[family], chance)
        return lang, float(sure * surer)

    return predict


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct column ``lang_pred, score``: ``und`` with score 0 for null texts and texts without a letter.

    A model without languages, learned from a table without labels, gives ``und`` for every text.
    """
    return text_function(lambda: predictor(model), SCHEMA)(text)


def is_written(text: Column | str) -> Column:
    """Whether a text column holds a letter; false for null texts."""
    return text_function(lambda: has_letter, "boolean")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``, from its whole text alone."""
    return with_fields(docs, ["doc_id"], predicted_language("text", model), SCHEMA)
