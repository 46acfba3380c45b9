"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.functions.categories import alignment_class, control_class
from panelkit.functions.numeric import log_target, rate_per, ratio_index, to_count, two_way_share
from panelkit.functions.text import normalize_name, strip_footnotes
from panelkit.models import features as feat
from panelkit.operators import aggregates as agg
from panelkit.operators.columns import conform_columns, dummies, flatten_lookup, group_dummies, interactions
from panelkit.operators.filters import drop_members, exclude_by_rules, filter_records
from panelkit.operators.joins import asof_prior, assert_unique
from panelkit.operators.ordering import arg_max, top_k
from panelkit.operators.windows import fill_down, signed_streak
from panelkit.sources.fixed_width import parse_agency_lines
from panelkit.sources.payloads import json_header_table, json_measure, json_unwrap


def test_to_count_truncates_and_defaults_to_zero(spark):
    rows = spark.createDataFrame([("12",), (" 7 ",), ("12.9",), ("-3.5",), ("1,234",), ("*",), ("",), (None,)], "v string")
    got = [r[0] for r in rows.select(to_count("v")).collect()]
    assert got == [12, 7, 12, -3, 0, 0, 0, 0]


def test_name_cleaning(spark):
    rows = spark.createDataFrame([("  new YORK ",), ("ALABAMA1,2",), ("123",), (None,)], "v string")
    got = rows.select(normalize_name("v").alias("n"), strip_footnotes("v").alias("s")).collect()
    assert got[0]["n"] == "New York"
    assert got[1]["s"] == "ALABAMA"
    assert got[2]["s"] is None
    assert got[3]["n"] is None


def test_rates_and_index_never_divide_by_zero(spark):
    rows = spark.createDataFrame([(10.0, 0.0, 5.0, 0.0), (10.0, 100000.0, 0.0, 2.0), (None, 5.0, 1.0, 1.0)],
                                 "a double, pop double, b double, c double")
    got = rows.select(rate_per("a", "pop").alias("r"), ratio_index("a", "b").alias("i"),
                      two_way_share("b", "c").alias("s"), log_target("b").alias("l")).collect()
    assert got[0]["r"] is None and got[0]["i"] == 2.0 and got[0]["s"] == 1.0
    assert got[1]["r"] == 10.0 and got[1]["i"] is None and got[1]["s"] == 0.0 and got[1]["l"] is None
    assert got[2]["i"] is None


def test_signed_streak_examples(spark):
    flags = [1, 1, 1, 1, 0, 0, 0, 0]
    rows = [("A", 2015 + i, f, 4) for i, f in enumerate(flags)] + [("B", 2015, 0, -8), ("B", 2016, 1, -8),
                                                                      ("B", 2017, 1, -8)]
    df = spark.createDataFrame(rows, "state string, year int, flag int, seed int")
    out = signed_streak(df, "flag", "state", "year", seed="seed").orderBy("state", "year")
    got = [r["streak"] for r in out.collect()]
    assert got == [5, 6, 7, 8, -2, -3, -4, -5, -9, 2, 3]


def test_signed_streak_null_flag_starts_a_later_run(spark):
    df = spark.createDataFrame([("A", 1, 1, 0), ("A", 2, None, 0), ("A", 3, 1, 0)],
                               "state string, year int, flag int, seed int")
    got = [r["streak"] for r in signed_streak(df, "flag", "state", "year", seed="seed").orderBy("year").collect()]
    assert got == [1, None, 2]


def test_asof_prior_is_strict_with_earliest_fallback(spark):
    probes = spark.createDataFrame([("A", y) for y in (2010, 2012, 2013, 2016, 2017)] + [("B", 2015)],
                                   "state string, year int")
    votes = spark.createDataFrame([("A", 2012, 40.0), ("A", 2016, 55.0)], "state string, year int, vote double")
    out = asof_prior(probes, votes, "state", "year", "vote", "prior").orderBy("state", "year").collect()
    assert [r["prior"] for r in out] == [40.0, 40.0, 40.0, 40.0, 55.0, None]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,)], "x double")
    got = [r["rows"] for r in agg.histogram(df, "x", 4).orderBy("bin").collect()]
    assert got == [1, 1, 0, 1]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    bins = agg.histogram(const, "x", 4).orderBy("bin").collect()
    assert sum(r["rows"] for r in bins) == 2 and bins[0]["lower"] == 1.5


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    r = agg.describe(df, ["x"]).first()
    assert r["mean"] == 3.75 and round(r["std"], 6) == 3.095696
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 3.0, 5.0)


def test_weighted_mean_and_correlation_edges(spark):
    df = spark.createDataFrame([(1, 10.0, 1.0, 5.0), (1, 20.0, 3.0, 5.0), (1, None, 3.0, 5.0)],
                               "g int, x double, w double, c double")
    assert agg.weighted_mean(df, ["g"], ["x"], "w").first()["x"] == 17.5
    corr = agg.correlation_matrix(df, ["x", "c"]).first()
    assert corr["n"] == 2 and corr["corr"] is None


def test_exclusion_rules(spark):
    panel = spark.createDataFrame([("A", 2020), ("A", 2021), ("A", None), ("B", 2015), ("B", None), ("C", 2021)],
                                  "state string, year int")
    rules = spark.createDataFrame([("A", 2021, None), ("B", None, None), (None, None, None)],
                                  "state string, year_from int, year_to int")
    got = sorted((tuple(r) for r in exclude_by_rules(panel, rules).collect()), key=lambda r: (r[0], r[1] or 0))
    assert got == [("A", None), ("A", 2020), ("C", 2021)]


def test_deny_list_keeps_null_keys(spark):
    df = spark.createDataFrame([("US",), ("CA",), (None,)], "s string")
    assert sorted(r[0] or "" for r in drop_members(df, "s", ["US"]).collect()) == ["", "CA"]


def test_repeated_covariate_key_fails(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1)], "state string, year int")
    with pytest.raises(Exception, match="repeats"):
        assert_unique(df, ["state", "year"], "covariate").collect()


def test_top_k_breaks_ties_on_keys(spark):
    df = spark.createDataFrame([("B", 1, 5.0), ("A", 2, 5.0), ("A", 1, 5.0), ("C", 1, 1.0), ("D", 1, None)],
                               "state string, year int, v double")
    got = [(r["state"], r["year"]) for r in top_k(df, "v", 2, ["state", "year"]).orderBy("rank").collect()]
    assert got == [("A", 1), ("A", 2)]
    first = arg_max(spark.createDataFrame([("x", 1.0, 2), ("y", 1.0, 1)], "f string, s double, p int"), "f", "s", "p")
    assert first.first()[0] == "y"


def test_control_and_alignment_classes(spark):
    rows = [(10, 5, 60, 40, None, False, 1), (5, 10, 40, 60, None, False, 1), (10, 5, 40, 60, None, False, 0),
            (None, 5, 40, 60, None, False, None), (0, 0, 0, 0, None, True, 1), (1, 2, 3, 4, "Divided", False, 0)]
    df = spark.createDataFrame(rows, "sr int, sd int, hr int, hd int, sup string, ex boolean, g int")
    leg = control_class("sr", "sd", "hr", "hd", exempt=F.col("ex"), supplied="sup")
    staged = df.withColumn("leg", leg)
    rep = F.when(F.col("leg").startswith("Rep"), 1.0).otherwise(0.0)
    dem = F.when(F.col("leg").startswith("Dem"), 1.0).otherwise(0.0)
    got = [(r["leg"], r["a"]) for r in staged.select("leg", alignment_class("g", rep, dem).alias("a")).collect()]
    assert got == [("Rep", "unified_rep"), ("Dem", "div_rep_gov"), ("Split", "div_dem_gov"), ("unknown", "unknown"),
                   ("Nonpartisan", "div_rep_gov"), ("Divided", "div_dem_gov")]


def test_agency_line_counters(spark):
    # Made-up fixed-width lines for the test: a detail record with blank, junk and negative counters.
    counters = ["        5", "      abc", "         ", "       -2", "+       3", "      1.5"] + ["         "] * 38
    line = "3" + "07" + "AGENCY1" + " " * 12 + "18 " + " " * 15 + "".join(counters) + "Town Policeé   "
    short = "3" + "07" + "X" * 10
    df = spark.createDataFrame([(1, line.encode("latin-1")), (2, short.encode("latin-1")),
                                (3, (line[:60]).encode("latin-1"))], "id int, line binary")
    got = {r["id"]: r for r in parse_agency_lines(df).collect()}
    assert 2 not in got
    assert got[1]["counter_total"] == 3 and got[1]["offence"] == "18" and got[1]["agency_name"] == "Town Policeé"
    assert got[3]["counter_total"] == 5 and got[3]["agency_name"] is None


def test_agency_line_counters_match_field_by_field_casts(spark):
    # Made-up counters for the test: control and line-break bytes, tabs, signs, full-width numbers, a cut line.
    rng = random.Random(3)
    pieces = ["         ", "        7", "\t      12", "  \x85   4 ", "      -31", "999999999", "      abc",
              "   1 2   ", "        +", "+8       ", "\x00\x00\x00\x00\x00\x00\x00\x00\x00", "  \xa0   5"]
    rows = []
    for i in range(60):
        counters = "".join(rng.choice(pieces) for _ in range(44))
        line = "3" + "07" + "AGENCY1" + " " * 12 + "18 " + " " * 15 + counters + "Name"
        rows.append((i, line[: rng.choice([len(line), 25, 47, 200, 436])].encode("latin-1")))
    df = spark.createDataFrame(rows, "id int, line binary")
    text = F.decode(F.col("line"), "ISO-8859-1")
    by_field = F.lit(0).cast("bigint")
    for k in range(44):
        field = F.substring(text, 41 + 9 * k, 9).try_cast("bigint")
        by_field = by_field + F.coalesce(field, F.lit(0).cast("bigint"))
    expected = {r["id"]: r["total"] for r in df.select("id", by_field.alias("total")).collect()}
    got = {r["id"]: r["counter_total"] for r in parse_agency_lines(df).collect()}
    assert got == expected


def test_json_payload_shapes(spark):
    # Made-up arrest payloads for the test, one per accepted or rejected shape.
    bodies = [(1, '[{"year": 2016, "actual": 7}, 5, {"data_year": 2017, "actual": null}]'),
              (2, '{"data": [{"year": 0, "data_year": "2018", "Drug/Narcotic Offenses": "12"}]}'),
              (3, '{"other": []}'), (4, 'not json'),
              (5, '[{"year": 2019, "a": 3, "b": "4", "c": true, "d": 2.5}]')]
    df = spark.createDataFrame(bodies, "pid int, body string")
    rec = json_unwrap(df, "body", keep=["pid"])
    period, value = json_measure(F.col("record"), ["year", "data_year"], ["actual", "Drug/Narcotic Offenses"])
    got = sorted((r["pid"], r["record_no"], r["p"], r["v"]) for r in
                 rec.select("pid", "record_no", period.alias("p"), value.alias("v")).collect())
    assert got == [(1, 0, 2016, 7.0), (1, 2, 2017, None), (2, 0, 2018, 12.0), (5, 0, 2019, 5.5)]


def test_header_table_binds_by_name(spark):
    df = spark.createDataFrame([(1, '[["B","A"],["2","1"],["4","3"]]'), (2, '[["A","B"],["5",null]]')],
                               "y int, body string")
    got = sorted(tuple(r) for r in json_header_table(df, "body", ["A", "B"], keep=["y"]).collect())
    assert got == [(1, "1", "2"), (1, "3", "4"), (2, "5", None)]


def test_folds_match_md5(spark):
    df = spark.createDataFrame([("Alpha", 2015), ("Beta", 2020)], "state string, year int")
    got = {(r["state"], r["year"]): r["fold"] for r in feat.assign_folds(df).collect()}
    for (s, y), f in got.items():
        digest = hashlib.md5(f"42|{s}|{y}".encode()).hexdigest()
        assert f == int(digest[:8], 16) % 5


def test_standardize_uses_population_std(spark):
    df = spark.createDataFrame([([float(x), 3.0],) for x in range(1, 6)], "features array<double>")
    z = sorted(r["z"][0] for r in feat.standardize(df, 2).collect())
    assert round(z[0], 6) == -1.414214
    assert all(r["z"][1] == 0.0 for r in feat.standardize(df, 2).collect())


def test_conform_columns_swaps_names_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = conform_columns(df, {"a": "b", "b": "a", "missing": "x"}, keep=["c"])
    assert out.columns == ["c", "b", "a"]
    assert tuple(out.first()) == (3, 1, 2)
    with pytest.raises(Exception):
        conform_columns(df, {"missing": "x"}, ignore_missing=False).collect()


def test_dummies_group_dummies_and_interactions(spark):
    df = spark.createDataFrame([("West", 2.0), ("South", 3.0), (None, 4.0), ("Mars", 5.0)], "region string, x double")
    d = dummies(df, "region", ["West", "South"]).collect()
    assert [(r["region_West"], r["region_South"]) for r in d] == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    g = group_dummies(df, "region", {"west": ["West"], "sun": ["South", "Mars"]}, base="other").collect()
    assert [(r["west"], r["sun"], r["other"]) for r in g] == [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0),
                                                             (0.0, 1.0, 0.0)]
    p = interactions(group_dummies(df, "region", {"west": ["West"]}), [("x", "west")]).collect()
    assert [r["x*west"] for r in p] == [2.0, 0.0, 0.0, 0.0]


def test_flatten_lookup_nested_maps_and_struct_lists(spark):
    df = spark.createDataFrame([("t", {"Ohio": {2015: 1.0, 2016: None}, "Iowa": {}})],
                               "src string, m map<string, map<int, double>>")
    rows = sorted(tuple(r) for r in flatten_lookup(df, "m", ("state", "year", "value")).collect())
    assert rows == [("t", "Ohio", 2015, 1.0), ("t", "Ohio", 2016, None)]
    lst = spark.createDataFrame([(1, [(2015, "a"), (2016, "b")]), (2, [])],
                                "id int, facts array<struct<year:int, label:string>>")
    assert sorted(tuple(r) for r in flatten_lookup(lst, "facts").collect()) == [(1, 2015, "a"), (1, 2016, "b")]


def test_filter_records_keeps_type_and_codes(spark):
    df = spark.createDataFrame([("3", "18"), ("3", "19"), ("1", "18"), (None, "180"), ("3", None)],
                               "record_type string, offence string")
    got = filter_records(df, "3", ["18", "180"], code_col="offence").collect()
    assert [tuple(r) for r in got] == [("3", "18")]


@pytest.mark.parametrize("block_rows", [1, 3, 50])
def test_blocked_fill_down_equals_the_plain_window(spark, block_rows):
    rng = random.Random(block_rows)
    rows = []
    for sheet in ("a", "b", "c"):
        for pos in rng.sample(range(1, 120), 40):
            rows.append((sheet, pos, rng.choice([None, None, None, f"L{pos}"])))
    rows += [(None, 5, "orphan"), (None, 9, None), (None, 70, None)]
    df = spark.createDataFrame(rows, "sheet string, pos int, label string")
    plain = fill_down(df, "label", ["sheet"], ["pos"], out="section")
    blocked = fill_down(df, "label", ["sheet"], ["pos"], out="section", block_rows=block_rows)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, blocked.collect()), key=str)
    assert blocked.columns == plain.columns
