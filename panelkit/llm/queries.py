"""The corpus operators over a folder of tables: each job takes ``(spark, root)`` and reads ``<root>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import (bpe, decontamination, divergence, language, licenses, merkle, secrets, sharding, simhash,
                           substring_dedup, toxicity, whitening)
from panelkit.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents", ["doc_id", "text", *columns])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def vocabulary(spark: SparkSession, folder: str | None = None) -> bpe.Vocabulary:
    """The multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.build_vocabulary(bpe.read_ranks(spark, f"{folder}/{VOCABULARY_FILE}"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, and their places as text and checksum."""
    found = secrets.scan_secrets(documents(spark, root))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed("spans", ("assign", "access", "hex")), 256).alias("base_sha256"),
                        secrets.listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    return decontamination.find_benchmark_passages(documents(spark, root), read_table(spark, root, "benchmark"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and checksums of its token ids and of the text decoded from them."""
    return (documents(spark, root).select("doc_id", bpe.round_trip("text", vocabulary(spark)).alias("r"))
            .select("doc_id", "r.n_tokens", "r.ids_sha256", "r.decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, root, "lang")
    model = language.train(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy that ends like the next document begins."""
    docs = (documents(spark, root).withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("n_chars", F.char_length("text").cast("long")))
    order = Window.partitionBy("range__").orderBy("copy__", "doc_id")
    half = F.expr("int(n_chars div 2)")
    edited = merkle.in_ranges(docs, "doc_id").withColumn("next", F.lead("text").over(order)).select(
        "range__", "copy__", "doc_id", "n_chars", merkle.merkle_fingerprint("text").alias("fingerprint"),
        F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
                 F.coalesce(F.substr("next", F.lit(1), half), F.lit(""))).alias("edited"))
    printed = edited.select("range__", "copy__", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                            merkle.merkle_fingerprint("edited").alias("edited_fingerprint"))
    return printed.withColumn("next", F.lead("fingerprint").over(order)).filter(~F.col("copy__")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        merkle.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        merkle.likeness("fingerprint", "next").alias("near_next"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document: exact phrases with their places, and all notices with a score."""
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return licenses.scan_licenses(documents(spark, root)).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["likeness"])), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 40 by its id, its slot there, and its shard once there are 41."""
    return sharding.assign_shards(documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, root), shingle_words=3, max_distance=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document holds."""
    return substring_dedup.remove_repeated_passages(documents(spark, root), digest=True).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.lower(F.hex("kept")).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier document holds."""
    return substring_dedup.remove_repeated_strings(documents(spark, root), digest=True).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source lies from the others of its language, and the words that set it apart."""
    return divergence.audit_sources(read_table(spark, root, "documents", ["text", "lang", "source"]))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight leading components of all of them, each scaled to variance one."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return whitening.whiten(rows, "vec_id", "embedding").withColumn("deviation", F.col("deviation").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its offending passages, learned from labelled documents that are not held out."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"])
    tagger = toxicity.train(docs.filter(~held_out()), labels.filter(~held_out()))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["stop"])), ",")
    return toxicity.score_documents(docs, tagger).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        spans.alias("spans"))
