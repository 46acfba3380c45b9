"""Descriptive profile of the panel: scorecards, distributions, trends and the long report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.categories import threshold_label
from panelkit.functions.numeric import log_target, round_report
from panelkit.operators import aggregates as agg
from panelkit.operators.ordering import bottom_k, rank_entities, top_k
from panelkit.operators.sets import stitch_sources
from panelkit.plans.panel import ANALYSIS_COLUMNS

INDEX = "criminalization_index"
# Orientation labels on either side of an average index of 1.
ORIENTATION_CUT = 1.0
ORIENTATION_HIGH = "Criminalization-oriented"
ORIENTATION_LOW = "Treatment-oriented"
# Measures described and correlated by the report.
DESCRIBED = [INDEX, "arrest_rate", "treatment_rate", "poverty_rate"]
CORRELATED = [INDEX, "arrest_rate", "treatment_rate", "poverty_rate", "median_income", "unemployment_rate",
              "pct_white", "pct_black", "pct_hispanic"]
BASELINE_FEATURES = ["poverty_rate", "median_income", "unemployment_rate", "pct_white", "pct_black",
                     "pct_hispanic"]


def entity_scorecard(analysis: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Mean index and rates per state, with its code, orientation label and rank."""
    means = agg.group_mean(analysis, ["state"], {"avg_index": INDEX, "avg_arrest": "arrest_rate",
                                                  "avg_treatment": "treatment_rate"})
    codes = (jurisdictions.select(F.col("juris_name").alias("state"), F.col("abbr").alias("code"))
             .filter(F.col("code").isNotNull()).dropDuplicates(["state"]))
    coded = means.join(codes, "state", "inner").withColumn(
        "orientation", threshold_label("avg_index", ORIENTATION_CUT, ORIENTATION_HIGH, ORIENTATION_LOW))
    ranked = rank_entities(coded, "avg_index", "state")
    return ranked.select("state", "code", "avg_index", "avg_arrest", "avg_treatment", "orientation",
                         F.col("rank").cast("int"))


def ranking_sensitivity(scorecards: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Mean index, orientation and rank of each state under several exclusion lists, and its rank shift from ``baseline``."""
    ranked = stitch_sources([card.select(F.lit(name).alias("exclusion_list"), "state", "avg_index", "orientation", "rank")
                             for name, card in scorecards.items()])
    usual = scorecards[baseline].select("state", F.col("rank").alias("__usual"))
    return ranked.join(usual, "state", "left").withColumn("rank_shift", F.col("rank") - F.col("__usual")).select(
        "exclusion_list", "state", "avg_index", "orientation", "rank", "rank_shift")


def orientation_counts(scorecard: DataFrame) -> DataFrame:
    """States on each side of the index threshold and their share of all scorecard rows."""
    counts = scorecard.groupBy("orientation").agg(F.count(F.lit(1)).alias("states"))
    total = scorecard.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("orientation", "states", (F.col("states") / F.col("__total")).alias("share")))


def attrition(panel: DataFrame) -> DataFrame:
    """Rows left after each successive filter from the panel to model-ready rows."""
    present = lambda cols: F.lit(True) if not cols else F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    return agg.attrition(panel, [
        ("panel", None),
        ("index", F.col(INDEX).isNotNull()),
        ("analysis", present(ANALYSIS_COLUMNS)),
        ("baseline_features", present(BASELINE_FEATURES)),
        ("log_label", F.col(INDEX) > 0),
    ]).select(F.col("step").cast("int"), "stage", F.col("rows").cast("bigint"))


def panel_describe(analysis: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the key measures."""
    return agg.describe(analysis, DESCRIBED).select(
        "measure", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max")


def weighted_trend(analysis: DataFrame) -> DataFrame:
    """Population-weighted national rates and mean index per year."""
    return agg.weighted_mean(analysis, ["year"], {"arrest_rate": "arrest_rate", "treatment_rate": "treatment_rate",
                                                  "mean_index": INDEX}, "population")


def index_rows(analysis: DataFrame, k: int = 10, largest: bool = True) -> DataFrame:
    """The ``k`` state-years with the highest (or lowest) index, ranked 1..k."""
    pick = top_k if largest else bottom_k
    ranked = pick(analysis, INDEX, k, ["state", "year"])
    return ranked.select(F.col("rank").cast("int"), "state", "year", "arrest_rate", "treatment_rate", INDEX)


def log_index_labels(analysis: DataFrame) -> DataFrame:
    """Natural-log index label of every analysis row with a positive index."""
    return (analysis.select("state", "year", log_target(INDEX).alias("label"))
            .filter(F.col("label").isNotNull()))


def entity_trends(analysis: DataFrame) -> DataFrame:
    """A separate least-squares line of the raw index on year for each state."""
    trends = agg.group_trends(analysis, "state", "year", INDEX)
    return trends.select("state", "n", "slope", "intercept", "r2")


def panel_report(counts: DataFrame, describe: DataFrame, top: DataFrame, bottom: DataFrame,
                 scorecard: DataFrame, trend: DataFrame, digits: int = 3) -> DataFrame:
    """The descriptive report as long ``(section, key, metric, value)`` rows, values rounded half to even."""
    def rows(df: DataFrame, section: str, key, metrics: dict[str, str]) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                   for m, c in metrics.items()]
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.inline(F.array(*structs)))

    d = describe.filter(F.col("measure") == INDEX)
    described = rows(d, "describe", F.col("measure"), {"count": "count", "mean": "mean", "std": "std",
                                                        "min": "min", "25%": "q25", "50%": "q50", "75%": "q75",
                                                        "max": "max"})
    key_sy = F.concat_ws("|", F.col("state"), F.col("year").cast("string"))
    parts = [
        rows(counts, "counts", F.lit(""), {"rows": "rows", "states": "states"}),
        described,
        rows(top, "top", key_sy, {INDEX: INDEX}),
        rows(bottom, "bottom", key_sy, {INDEX: INDEX}),
        rows(scorecard, "entity_mean", F.col("state"), {"avg_index": "avg_index"}),
        rows(trend, "trend", F.col("year").cast("string"), {"arrest_rate": "arrest_rate",
                                                           "treatment_rate": "treatment_rate"}),
    ]
    out = stitch_sources(parts)
    return out.select("section", "key", "metric", round_report("value", digits).alias("value"))


def period_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows with a non-null state per year for each named source table."""
    return stitch_sources([agg.coverage(df.select("state", "year"), "year", "state")
                           .select(F.lit(name).alias("source"), F.col("year").cast("int"), "rows")
                           for name, df in sources.items()])


def staffing_index(panel: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per state: rows with both an index and a staffing rate, their means and correlation.

    The correlation is null with fewer than two rows or a constant side.
    """
    both = (panel.select("state", "year", INDEX)
            .join(staffing.select("state", "year", "police_per_100k"), ["state", "year"], "left")
            .filter(F.col(INDEX).isNotNull() & F.col("police_per_100k").isNotNull()))
    y, x = F.col(INDEX), F.col("police_per_100k")
    g = both.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mean_police"), F.avg(y).alias("mean_index"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    corr = F.when((F.col("rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return g.select("state", F.col("rows").cast("bigint"), "mean_police", "mean_index", corr.alias("corr"))
