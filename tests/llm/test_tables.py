"""Operators over whole tables: near duplicates, fingerprints, shards, components and the pipeline."""

import re
from collections import Counter

import pytest
import xxhash
from corpora import documents, prose, sample_texts
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelkit.llm import merkle, sharding, simhash
from panelkit.llm.components import connected_components


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """The smallest reachable position of each fingerprint, by comparing all pairs again and again."""
    least, changed = list(range(len(prints))), True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_match_brute_force(spark):
    texts = sample_texts()
    prints = [plain_simhash(t) for t in texts]
    got = sorted(map(tuple, simhash.near_duplicates(documents(spark)).collect()))
    assert got == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(prints, 2)))]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_connect_all_close_pairs(spark, distance):
    prints = [0, 1, 3, 7, 31, 1 << 63, 1 << 63 | 1, 5 << 40, 7 << 40, 0x7FFFFFFFFFFFFFFF]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    groups = [found.get(p, p) for p in signed]
    expected = components(prints, distance)
    assert [[a == b for b in groups] for a in groups] == [[a == b for b in expected] for a in expected]


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_fingerprints_tell_texts_apart_and_locate_edits(spark):
    old = "One. Two!\nThree.\n\nFour? Five."
    rows = [(old, old), (old, old.replace("Four", "4")), (old, "Else."), (None, ""), ("", " ")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        merkle.merkle_fingerprint("a").alias("a"), merkle.merkle_fingerprint("b").alias("b"))
    got = pairs.select(F.col("a") == F.col("b"), merkle.likeness("a", "b"), merkle.edited_paragraphs("a", "b")).collect()
    assert [tuple(r) for r in got] == [(True, 1.0, []), (False, 0.8, [2]), (False, 0.0, [0]), (True, 1.0, []),
                                       (False, 0.0, [0])]


def test_neighbours_form_a_ring(spark):
    rows = spark.createDataFrame([(k, 10 * k) for k in (5, 1, 9, 3, 7)] + [(None, 0)], "k long, v long").repartition(3)
    order = Window.partitionBy("range__").orderBy("copy__", "k")
    for size in (1, 2, 100):
        after = merkle.in_ranges(rows, "k", size).withColumn("next", F.lead("k").over(order)).filter("not copy__")
        assert sorted(map(tuple, after.filter("k is not null").select("k", "next", "v").collect())) == [
            (1, 3, 10), (3, 5, 30), (5, 7, 50), (7, 9, 70), (9, 1, 90)]
        assert after.filter("k is null").count() == 1


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("SHARD"))
    rows = sharding.assign_shards(docs, 8).collect()
    assert {(r.size, r.grown_shard in (r.shard, 8)) for r in rows} == {(18, True)}
    assert sum(r.grown_shard == 8 for r in rows) == pytest.approx(4000 / 9, rel=0.25)
    for shard, n in Counter(r.shard for r in rows).items():
        assert n == pytest.approx(500, rel=0.25)
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_shard_weights_and_odd_rows(spark):
    weighted = spark.range(6000).select(sharding.rendezvous_shard("id", [1, 0, 2]).alias("s")).groupBy("s").count().collect()
    assert {r.s: round(r["count"] / 2000) for r in weighted} == {0: 1, 2: 2}
    rows = sharding.assign_shards(spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string"), 3).collect()
    assert len(rows) == 3 and len({(r.shard, r.slot) for r in rows}) == 3
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("id", [0, 0])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = prose(900, 40)
    clean = [prose(i, 60) for i in range(8)]
    # The password is made up for the test.
    texts = [*clean, clean[2], f"{prose(50, 9)} {item}", "password=abcdef123 " + prose(60, 50), None, "", "12 34"]
    langs = ["en", None] * 7
    docs = spark.createDataFrame([(i, t, langs[i], "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(8), 10]
    assert all(r.n_tokens == len(r.ids) > 0 for r in got.values())


def test_documents_without_labels_stay_in_the_corpus(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = documents(spark, ["a text", None, "12 34", "", "é"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4]
