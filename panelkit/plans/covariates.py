"""State-year covariates: demographics, deaths, prisons, staffing, policies and politics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.functions.categories import alignment_class, control_class, starts_flag
from panelkit.functions.numeric import nan_to_null, rate_per, share, to_integer, to_number, two_way_share
from panelkit.functions.text import normalize_name
from panelkit.operators.columns import dummies
from panelkit.operators.filters import drop_members, select_snapshot
from panelkit.operators.joins import asof_prior, effective_flag, panel_spine
from panelkit.operators.windows import signed_streak
from panelkit.plans.arrests import STUDY_YEARS, state_list
from panelkit.sources.payloads import json_header_table, json_records

# Survey variables: output column -> survey variable code.
SURVEY_FIELDS = {
    "state": "NAME",
    "state_code": "state",
    "population": "B01003_001E",
    "poverty_pop": "B17001_002E",
    "poverty_universe": "B17001_001E",
    "median_income": "B19013_001E",
    "pop_white_nonhisp": "B03002_003E",
    "pop_black_nonhisp": "B03002_004E",
    "pop_hispanic": "B03002_012E",
    "unemployed": "B23025_005E",
    "labor_force": "B23025_002E",
}

# Mortality records: every field is text.
MORTALITY_FIELDS = ("state", "state_name", "year", "month", "period", "indicator", "data_value",
                    "percent_complete", "footnote_symbol")
MORTALITY_SCHEMA = StructType([StructField(f, StringType()) for f in MORTALITY_FIELDS])
# The December twelve-month-ending count of overdose deaths stands for its year.
DEATH_SNAPSHOT = {"indicator": "Number of Drug Overdose Deaths", "period": "12 month-ending", "month": "December"}
# Mortality codes that are not states: the national total, a city and the territories.
NON_STATE_CODES = ("US", "YC", "PR", "VI", "GU", "AS", "MP")

# Alignment classes that become indicator columns (unified_rep is the base).
ALIGNMENT_DUMMIES = ("unified_dem", "div_rep_gov", "div_dem_gov")


def demographic_shares(payloads: DataFrame, years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Population, income and demographic shares per state and year from survey payloads.

    Header-first payloads bind by column name; unparseable values give null
    and a ratio with a null side or a zero divisor is null.
    """
    p = payloads.select("year", "body")
    if years is not None:
        p = p.filter(F.col("year").between(*years))
    rows = json_header_table(p, "body", SURVEY_FIELDS, keep=["year"])
    n = {k: to_number(k) for k in SURVEY_FIELDS if k not in ("state", "state_code")}
    return rows.select(
        "state", F.col("year").cast("int"),
        n["population"].try_cast("bigint").alias("population"),
        n["pop_white_nonhisp"].try_cast("bigint").alias("pop_white_nonhisp"),
        n["pop_black_nonhisp"].try_cast("bigint").alias("pop_black_nonhisp"),
        n["pop_hispanic"].try_cast("bigint").alias("pop_hispanic"),
        n["median_income"].alias("median_income"),
        share(n["poverty_pop"], n["poverty_universe"]).alias("poverty_rate"),
        share(n["unemployed"], n["labor_force"]).alias("unemployment_rate"),
        share(n["pop_white_nonhisp"], n["population"]).alias("pct_white"),
        share(n["pop_black_nonhisp"], n["population"]).alias("pct_black"),
        share(n["pop_hispanic"], n["population"]).alias("pct_hispanic"),
    )


def annual_death_snapshot(payloads: DataFrame, years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """The December twelve-month-ending overdose death count per state and year."""
    recs = json_records(payloads.select("body"), "body", MORTALITY_SCHEMA)
    recs = select_snapshot(recs, DEATH_SNAPSHOT).withColumn("__year", to_integer("year").cast("int"))
    if years is not None:
        recs = recs.filter(F.col("__year").between(*years))
    recs = drop_members(recs, "state", NON_STATE_CODES)
    return recs.select(F.col("state_name").alias("state"), F.col("state").alias("state_abbr"),
                       F.col("__year").alias("year"), to_number("data_value").alias("overdose_deaths"),
                       "percent_complete", "footnote_symbol")


def prison_indicator_extract(history: DataFrame, jurisdictions: DataFrame,
                             years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Prison population and its supplied rate per state and year from the wide history."""
    h = history.select("state_name", "year", "total_prison_pop", "total_prison_pop_rate")
    if years is not None:
        h = h.filter(F.col("year").between(*years))
    names = state_list(jurisdictions).select(F.col("juris_name").alias("state"))
    h = h.dropDuplicates(["state_name", "year"]).withColumn("state", normalize_name("state_name"))
    return h.join(names, "state", "inner").select(
        "state", F.col("year").cast("int"),
        nan_to_null(F.col("total_prison_pop").cast("double")).alias("prison_population"),
        nan_to_null(F.col("total_prison_pop_rate").cast("double")).alias("incarceration_rate"))


def kept_staff(staff: DataFrame, jurisdictions: DataFrame, years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """``state, year, ori, officer_ct`` of every staff record of a state, each record once."""
    s = staff.select("staff_id", "data_year", "state_abbr", "ori", "officer_ct")
    if years is not None:
        s = s.filter(F.col("data_year").between(*years))
    states = state_list(jurisdictions).select(F.col("abbr").alias("__abbr"),
                                              F.col("juris_name").alias("state"))
    s = s.dropDuplicates(["staff_id"]).join(states, F.upper("state_abbr") == F.col("__abbr"), "inner")
    return s.select("state", F.col("data_year").cast("int").alias("year"), "ori", "officer_ct")


def staffing_rates(staff: DataFrame, jurisdictions: DataFrame, demographics: DataFrame,
                   years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Sworn officers per state and year, and per 100,000 residents."""
    totals = (kept_staff(staff, jurisdictions, years).groupBy("state", "year")
              .agg(F.coalesce(F.sum("officer_ct"), F.lit(0)).cast("bigint").alias("total_officers")))
    pop = demographics.select(normalize_name("state").alias("state"), "year", "population")
    pop = pop.groupBy("state", "year").agg(F.max("population").alias("population"))
    return (totals.join(pop, ["state", "year"], "left")
            .select("state", "year", "total_officers",
                    rate_per("total_officers", "population").alias("police_per_100k")))


def _governors(governors: DataFrame) -> DataFrame:
    return (governors.dropDuplicates(["state", "year"])
            .select(normalize_name("state").alias("state"), F.col("year").cast("int").alias("year"),
                    F.col("republican_gov").cast("int").alias("republican_gov")))


def policy_calendar(jurisdictions: DataFrame, governors: DataFrame,
                    years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Legalisation and governor-party flags for every state and study year."""
    states = state_list(jurisdictions).select(F.col("juris_name").alias("state"), "legal_from")
    spine = panel_spine(states, "state", *years)
    flagged = effective_flag(spine, states, "state", "legal_from", "marijuana_legal")
    gov = _governors(governors).groupBy("state", "year").agg(F.first("republican_gov").alias("republican_gov"))
    return (flagged.join(gov, ["state", "year"], "left")
            .select("state", F.col("year").cast("int"), "marijuana_legal", "republican_gov"))


def tenure_features(jurisdictions: DataFrame, governors: DataFrame, elections: DataFrame,
                    years: tuple[int, int] = STUDY_YEARS, switch_bonus: int = 1,
                    strict_prior: bool = True) -> DataFrame:
    """Signed governor-party streak and the prior presidential vote share per state and year."""
    states = state_list(jurisdictions).select(F.col("juris_name").alias("state"), "streak_seed")
    spine = panel_spine(states, "state", *years)
    seeds = states.dropDuplicates(["state"])
    gov = _governors(governors).join(seeds, "state", "left")
    streak = signed_streak(gov, "republican_gov", "state", "year", seed="streak_seed",
                           out="gov_streak", switch_bonus=switch_bonus).select("state", "year", "gov_streak")
    votes = elections.dropDuplicates(["state", "year"]).select(
        normalize_name("state").alias("state"), F.col("year").cast("int").alias("year"),
        F.col("vote_rep").cast("double").alias("vote_rep"))
    with_streak = spine.join(streak, ["state", "year"], "left")
    out = asof_prior(with_streak, votes, key="state", time="year", value="vote_rep", out="pres_vote_rep",
                     obs_time="year", strict=strict_prior)
    return out.select("state", F.col("year").cast("int"), "gov_streak", "pres_vote_rep")


def control_features(seats: DataFrame, governors: DataFrame,
                     years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Legislative control, Republican seat shares and governor-legislature alignment.

    The exempt (non-partisan) jurisdiction is the one whose seat counts are
    never positive anywhere in the seats table.
    """
    seat_cols = ["senate_dem", "senate_rep", "house_dem", "house_rep"]
    s = seats.dropDuplicates(["state", "year"]).withColumn("__key", normalize_name("state"))
    exempt = (s.groupBy("__key").agg(F.max(F.greatest(*seat_cols)).alias("__max"))
              .select("__key", F.coalesce(F.col("__max") <= 0, F.lit(True)).alias("__exempt")))
    if years is not None:
        s = s.filter(F.col("year").between(*years))
    s = s.join(exempt, "__key", "left")
    leg = control_class("senate_rep", "senate_dem", "house_rep", "house_dem",
                        exempt=F.coalesce(F.col("__exempt"), F.lit(False)), supplied="leg_control")
    gov = (_governors(governors).groupBy(F.col("state").alias("__key"), "year")
           .agg(F.first("republican_gov").alias("__gov")))
    staged = (s.join(gov, ["__key", "year"], "left")
              .withColumn("leg_control", leg)
              .withColumn("unified_rep", starts_flag("leg_control", "Rep"))
              .withColumn("unified_dem", starts_flag("leg_control", "Dem")))
    staged = staged.withColumn("gov_leg_alignment", alignment_class("__gov", "unified_rep", "unified_dem"))
    staged = dummies(staged, "gov_leg_alignment", ALIGNMENT_DUMMIES, prefix="align")
    return staged.select(
        "state", F.col("year").cast("int"), "leg_control",
        two_way_share("senate_rep", "senate_dem").alias("senate_rep_pct"),
        two_way_share("house_rep", "house_dem").alias("house_rep_pct"),
        "unified_rep", "unified_dem", "gov_leg_alignment",
        *[f"align_{c}" for c in ALIGNMENT_DUMMIES])
