"""Treatment admissions: episode counts, code audits and arrival profiles.

The admissions microdata is the largest input. Each function reads only the
columns it needs, filters before the first shuffle, and deduplicates on
``episode_id`` (whose hash spreads evenly, even when one jurisdiction holds a
large share of the rows). Aggregations by state combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.aggregates import conditional_counts, value_counts
from panelkit.plans.arrests import STUDY_YEARS, state_list
from panelkit.sources.sinks import write_and_read

# Substance class codes: 0 none, 1 alcohol only, 2 drugs only, 3 both; -9 missing.
SUBSTANCE_CODES = (0, 1, 2, 3)
ANY_SUBSTANCE = (1, 2, 3)
DRUG_SUBSTANCE = (2, 3)
# Admission years the code book covers.
CODE_BOOK_YEARS = (2013, 2023)


def kept_episodes(admissions: DataFrame, jurisdictions: DataFrame,
                  years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Distinct episodes of known states in ``years`` with a substance class 1-3.

    Repeated deliveries of an episode are exact copies, so filtering before
    the deduplication is equivalent and shrinks the shuffle.
    """
    a = (admissions.select("episode_id", "admyr", "stfips", "alcdrug")
         .filter(F.col("admyr").between(*years) & F.col("alcdrug").isin(*ANY_SUBSTANCE)))
    states = state_list(jurisdictions).select(F.col("fips").alias("__fips"),
                                              F.col("juris_name").alias("state"))
    return (a.dropDuplicates(["episode_id"])
            .join(states, F.col("stfips").cast("int") == F.col("__fips"), "inner").drop("__fips"))


def episode_counts_from(episodes: DataFrame) -> DataFrame:
    """All-substance and drug admissions per state and year from distinct kept episodes."""
    counts = conditional_counts(episodes, ["state", "admyr"], {
        "treatment_admissions": None,
        "drug_treatment_admissions": F.col("alcdrug").isin(*DRUG_SUBSTANCE),
    })
    return counts.select("state", F.col("admyr").cast("int").alias("year"),
                         F.col("treatment_admissions").cast("bigint"),
                         F.col("drug_treatment_admissions").cast("bigint"))


def episode_counts(admissions: DataFrame, jurisdictions: DataFrame,
                   years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Count all-substance and drug treatment admissions per state and year.

    An empty drug subset gives null, not 0.
    """
    return episode_counts_from(kept_episodes(admissions, jurisdictions, years))


def recounted_episodes(admissions: DataFrame, late: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``episode_counts`` of the state-years that the ``late`` rows of ``admissions`` belong to, and of no others.

    The raw codes of those state-years are written as a small table first, so
    that the filter on the microdata needs no shuffle.
    """
    wanted = (late.filter(F.col("admyr").between(*STUDY_YEARS) & F.col("alcdrug").isin(*ANY_SUBSTANCE))
              .select("stfips", "admyr").distinct())
    touched = admissions.join(write_and_read(wanted, "late_state_years"), ["stfips", "admyr"], "left_semi")
    return episode_counts(touched, jurisdictions)


def audit_reasons(admissions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Every stored admission row (repeats included) with the reasons it cannot be placed.

    ``reasons`` holds ``state`` (code not in the code list), ``year`` (outside
    the code book years) and ``substance`` (null or not a class code). Rows
    with no reason are left out.
    """
    codes = (jurisdictions.select(F.col("fips").alias("__fips"), F.lit(True).alias("__known"))
             .dropDuplicates(["__fips"]))
    joined = admissions.join(codes, F.col("stfips").cast("int") == F.col("__fips"), "left")
    reasons = F.filter(F.array(
        F.when(F.col("__known").isNull(), F.lit("state")),
        F.when(~F.col("admyr").between(*CODE_BOOK_YEARS) | F.col("admyr").isNull(), F.lit("year")),
        F.when(F.col("alcdrug").isNull() | ~F.col("alcdrug").isin(*SUBSTANCE_CODES), F.lit("substance")),
    ), lambda r: r.isNotNull())
    return (joined.withColumn("reasons", reasons).drop("__fips", "__known")
            .filter(F.size("reasons") > 0))


def audit_summary(quarantine: DataFrame) -> DataFrame:
    """Rows per reason and offending code value, from the quarantined rows."""
    exploded = quarantine.select(F.explode("reasons").alias("reason"), "stfips", "admyr", "alcdrug")
    code = (F.when(F.col("reason") == "state", F.col("stfips"))
             .when(F.col("reason") == "year", F.col("admyr"))
             .otherwise(F.col("alcdrug"))).cast("int")
    return exploded.groupBy("reason", code.alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def admissions_by_code_year(admissions: DataFrame) -> DataFrame:
    """Stored rows per raw jurisdiction code and admission year, as they are."""
    return (admissions.groupBy(F.col("stfips").cast("int").alias("stfips"), F.col("admyr").cast("int").alias("admyr"))
            .agg(F.count(F.lit(1)).alias("rows")))


def substance_code_counts(admissions: DataFrame) -> DataFrame:
    """Rows per non-null substance class code, most frequent first (ties by the smaller code)."""
    counts = value_counts(admissions.select(F.col("alcdrug").cast("int").alias("alcdrug")), "alcdrug")
    return counts.select("alcdrug", "rows", F.col("rank").cast("int"))


def late_arrival_profile(admissions: DataFrame, years: tuple[int, int] = CODE_BOOK_YEARS) -> DataFrame:
    """Distinct episodes per admission year and arrival lag in calendar years."""
    a = (admissions.select("episode_id", "admyr", "received_at").filter(F.col("admyr").between(*years))
         .dropDuplicates(["episode_id"]))
    lag = (F.year("received_at") - F.col("admyr")).cast("int")
    return (a.groupBy(F.col("admyr").cast("int").alias("admyr"), lag.alias("lag_years"))
            .agg(F.count(F.lit(1)).alias("episodes")))
