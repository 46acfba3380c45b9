"""Model-ready rows: feature sets, region dummies, interactions, labels, z-scores and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import log_target
from panelkit.operators.columns import group_dummies

INDEX = "criminalization_index"

# Region groups that get an indicator column; the remaining group (South) is the base.
REGION_DUMMIES = {"region_northeast": "Northeast", "region_midwest": "Midwest", "region_west": "West"}

BASELINE = ["poverty_rate", "median_income", "unemployment_rate", "pct_white", "pct_black", "pct_hispanic",
            "year"]
# Products of two columns; ``region_base`` is one minus the region indicators.
INTERACTIONS = [
    ("pres_vote_rep", "overdose_death_rate"),
    ("pres_vote_rep", "incarceration_rate"),
    ("senate_rep_pct", "incarceration_rate"),
    ("incarceration_rate", "poverty_rate"),
    ("overdose_death_rate", "marijuana_legal"),
    ("incarceration_rate", "region_midwest"),
    ("incarceration_rate", "region_base"),
]
EXTENDED = (BASELINE[:6] + ["year"] + list(REGION_DUMMIES)
            + ["overdose_death_rate", "incarceration_rate", "marijuana_legal", "republican_gov", "pres_vote_rep",
               "gov_streak", "senate_rep_pct", "house_rep_pct", "align_unified_dem", "align_div_rep_gov",
               "align_div_dem_gov"]
            + [f"{a}*{b}" for a, b in INTERACTIONS])
# Named feature sets: the six demographic measures with year, the same with the
# region indicators, and the extended set with policy, politics and interactions.
FEATURE_SETS = {
    "baseline": BASELINE,
    "baseline_regions": BASELINE + list(REGION_DUMMIES),
    "extended": EXTENDED,
}


def with_regions(panel: DataFrame, jurisdictions: DataFrame, entity: str = "state") -> DataFrame:
    """Add the region indicators and ``region_base`` from each state's region group."""
    regions = jurisdictions.select(F.col("juris_name").alias(entity), "region_group").dropDuplicates([entity])
    out = panel.join(regions, entity, "left")
    groups = {name: [group] for name, group in REGION_DUMMIES.items()}
    return group_dummies(out, "region_group", groups, base="region_base").drop("region_group")


def feature_column(name: str) -> Column:
    """A feature by name; ``a*b`` is the product of two columns."""
    if "*" in name:
        a, b = name.split("*")
        return F.col(a).cast("double") * F.col(b).cast("double")
    return F.col(name).cast("double")


def feature_frame(panel: DataFrame, jurisdictions: DataFrame, feature_set: str | Sequence[str] = "extended",
                  log_label: bool = True, keys: Sequence[str] = ("state", "year")) -> DataFrame:
    """Rows complete in every feature and the index, with ``features`` (array<double>) and ``label``.

    With ``log_label`` the label is the natural log of the index and rows
    with an index of 0 or below are left out; otherwise the raw index.
    """
    names = FEATURE_SETS[feature_set] if isinstance(feature_set, str) else list(feature_set)
    staged = with_regions(panel, jurisdictions)
    staged = staged.select(*keys, *[feature_column(n).alias(f"__f{i}") for i, n in enumerate(names)],
                           F.col(INDEX).cast("double").alias("__index"))
    cond = F.col("__index").isNotNull()
    for i in range(len(names)):
        cond = cond & F.col(f"__f{i}").isNotNull() & ~F.isnan(f"__f{i}")
    if log_label:
        cond = cond & (F.col("__index") > 0)
    label = log_target("__index") if log_label else F.col("__index")
    return staged.filter(cond).select(*keys, F.array(*[F.col(f"__f{i}") for i in range(len(names))]).alias("features"),
                                      label.alias("label"))


def feature_moments(df: DataFrame, size: int, col: str = "features") -> DataFrame:
    """One row: the mean and population standard deviation of each of ``size`` array positions."""
    aggs = []
    for i in range(size):
        aggs += [F.avg(F.col(col)[i]).alias(f"m{i}"), F.stddev_pop(F.col(col)[i]).alias(f"s{i}")]
    return df.agg(*aggs).select(F.array(*[F.col(f"m{i}") for i in range(size)]).alias("__mean"),
                                F.array(*[F.col(f"s{i}") for i in range(size)]).alias("__std"))


def standardize(df: DataFrame, size: int, col: str = "features", out: str = "z") -> DataFrame:
    """Z-scores of every array position using the population std; a constant position becomes 0.

    The moments are one aggregated row, attached to every input row.
    """
    moments = feature_moments(df, size, col)
    z = F.transform(F.col(col), lambda x, i: F.when(F.col("__std")[i] > 0,
                                                   (x - F.col("__mean")[i]) / F.col("__std")[i])
                    .otherwise(F.lit(0.0)))
    return df.crossJoin(F.broadcast(moments)).withColumn(out, z).drop("__mean", "__std")


def fold_of(text: Column, k: int = 5) -> Column:
    """Fold number 0..k-1: the first 8 hex digits of the MD5 of ``text`` as an unsigned integer, mod ``k``."""
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, keys: Sequence[str] = ("state", "year"), k: int = 5, seed: int = 42,
                 out: str = "fold") -> DataFrame:
    """One repeatable split: the fold hashes ``seed|key1|key2...``.

    Hashing every key spreads an entity's rows over folds; hashing the entity
    alone (``keys=('state',)``) holds each entity out whole.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in keys])
    return df.withColumn(out, fold_of(text, k))
