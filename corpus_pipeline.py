"""A corpus made ready for training in five stages, each reading what the one before has written.

``run(spark, sf_dir)`` applies ``STAGES`` to the table ``documents``. Every stage takes
``(spark, docs, sf_dir)`` and returns the documents it keeps with their columns; the last returns tokens.
Rows with null ids or texts pass through every stage that does not reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, decontamination, language, queries, secrets, simhash
from panelkit.llm.texts import free_name
from panelkit.sources.sinks import write_and_read
from panelkit.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are written in a language: null texts and texts without a letter go."""
    model = language.train(docs.filter(~queries.held_out()))
    if not model.families:  # no labels to learn from: which language it is stays open
        return docs.filter(language.is_written("text"))
    name = free_name(docs, "predicted")
    return (docs.withColumn(name, language.predicted_language("text", model))
            .filter(F.col(name)["lang_pred"] != language.UNDETERMINED).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = write_and_read(found.select("doc_id").distinct(), "benchmark_leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with the secrets in its text masked."""
    return (docs.withColumn("text", secrets.masked_text("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, ready to be packed for training."""
    return (docs.select("doc_id", "lang", "source", bpe.token_ids("text", queries.vocabulary(spark)).alias("ids"))
            .select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
