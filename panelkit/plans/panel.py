"""The state-year analysis panel: facts, covariates, rates and the criminalization index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import rate_per, ratio_index
from panelkit.functions.text import normalize_name
from panelkit.operators.filters import drop_members, nullify_where
from panelkit.operators.joins import align_facts, enrich

KEYS = ["state", "year"]

# Panel columns in their published order.
PANEL_COLUMNS = [
    "state", "year", "drug_arrests", "drug_treatment_admissions", "population", "poverty_rate",
    "median_income", "unemployment_rate", "pct_white", "pct_black", "pct_hispanic", "marijuana_legal",
    "republican_gov", "overdose_deaths", "incarceration_rate", "gov_streak", "pres_vote_rep",
    "senate_rep_pct", "house_rep_pct", "gov_leg_alignment", "align_unified_dem", "align_div_rep_gov",
    "align_div_dem_gov", "arrest_rate", "treatment_rate", "overdose_death_rate", "criminalization_index",
]

# Columns that an analysis row must have.
ANALYSIS_COLUMNS = ["criminalization_index", "arrest_rate", "treatment_rate", "poverty_rate", "population"]


@dataclass(frozen=True)
class PanelInputs:
    """The derived tables the panel joins, each keyed by ``state`` and ``year``."""

    arrests: DataFrame
    admissions: DataFrame
    demographics: DataFrame
    policies: DataFrame
    deaths: DataFrame
    prisons: DataFrame
    tenure: DataFrame
    control: DataFrame


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    """Normalise the name key and keep only non-null keys and ``cols``."""
    return (df.select(normalize_name("state").alias("state"), F.col("year").cast("int").alias("year"), *cols)
            .filter(F.col("state").isNotNull() & F.col("year").isNotNull()))


def build_panel(inputs: PanelInputs, check_unique: bool = True) -> DataFrame:
    """Join facts and covariates into the 27-column state-year panel.

    Rows are every state-year with arrests or admissions (full outer match);
    covariates attach by left join after their keys are checked for
    repeats. Rates are per 100,000 residents; the index is the arrest rate
    over the treatment rate when the latter is positive.
    """
    facts = align_facts(_keyed(inputs.arrests, "drug_arrests"),
                        _keyed(inputs.admissions, "drug_treatment_admissions"), KEYS)
    return with_covariates(facts, inputs, check_unique)


def with_covariates(facts: DataFrame, inputs: PanelInputs, check_unique: bool = True) -> DataFrame:
    """Panel rows of ``facts`` (``state, year, drug_arrests, drug_treatment_admissions``), one for each of its rows."""
    covariates = [
        (_keyed(inputs.demographics, "population", "poverty_rate", "median_income", "unemployment_rate",
                "pct_white", "pct_black", "pct_hispanic"),
         ["population", "poverty_rate", "median_income", "unemployment_rate", "pct_white", "pct_black",
          "pct_hispanic"]),
        (_keyed(inputs.policies, "marijuana_legal", "republican_gov"), ["marijuana_legal", "republican_gov"]),
        (_keyed(inputs.deaths, "overdose_deaths"), ["overdose_deaths"]),
        (_keyed(inputs.prisons, "incarceration_rate"), ["incarceration_rate"]),
        (_keyed(inputs.tenure, "gov_streak", "pres_vote_rep"), ["gov_streak", "pres_vote_rep"]),
        (_keyed(inputs.control, "senate_rep_pct", "house_rep_pct", "gov_leg_alignment", "align_unified_dem",
                "align_div_rep_gov", "align_div_dem_gov"),
         ["senate_rep_pct", "house_rep_pct", "gov_leg_alignment", "align_unified_dem", "align_div_rep_gov",
          "align_div_dem_gov"]),
    ]
    joined = enrich(facts, covariates, KEYS, check_unique=check_unique)
    rated = (joined
             .withColumn("arrest_rate", rate_per("drug_arrests", "population"))
             .withColumn("treatment_rate", rate_per("drug_treatment_admissions", "population"))
             .withColumn("overdose_death_rate", rate_per("overdose_deaths", "population")))
    rated = rated.withColumn("criminalization_index", ratio_index("arrest_rate", "treatment_rate"))
    return rated.select(*PANEL_COLUMNS)


def analysis_rows(panel: DataFrame) -> DataFrame:
    """Panel rows complete in the columns the descriptive analysis needs."""
    cond = F.lit(True)
    for c in ANALYSIS_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return panel.filter(cond)


def refresh_merge(stored: DataFrame, fresh: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Upsert ``fresh`` into ``stored`` by ``keys``; report which rows changed.

    A key whose ``compare`` values differ (null-safe) is replaced, a new key
    is inserted, keys only in ``stored`` stay. ``changed`` is true for
    inserted or replaced rows. Both sides hold one row per key.
    """
    s = stored.select(*keys, *[F.col(c).alias(f"__old_{c}") for c in compare], F.lit(True).alias("__stored"))
    f = fresh.select(*keys, *compare, F.lit(True).alias("__fresh"))
    joined = f.join(s, keys, "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    in_fresh = F.col("__fresh").isNotNull()
    changed = in_fresh & (F.col("__stored").isNull() | ~same)
    values = [F.when(in_fresh, F.col(c)).otherwise(F.col(f"__old_{c}")).alias(c) for c in compare]
    return joined.select(*keys, *values, F.coalesce(changed, F.lit(False)).alias("changed"))


def refreshed_panel(stored: DataFrame, recounted: DataFrame, inputs: PanelInputs) -> DataFrame:
    """The ``stored`` panel with the state-years of ``recounted`` replaced or added.

    ``recounted`` holds new admission counts (``state, year, drug_treatment_admissions``).
    Arrests of its state-years come from the stored rows, so the arrest sources are not
    read again, and all other rows stay as they are.
    """
    facts = _keyed(recounted, "drug_treatment_admissions").join(stored.select(*KEYS, "drug_arrests"), KEYS, "left")
    merged = refresh_merge(stored, with_covariates(facts, inputs), KEYS, [c for c in PANEL_COLUMNS if c not in KEYS])
    return merged.select(*PANEL_COLUMNS)


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """State-years that ``after`` adds to or changes in ``before``, with their admissions and index on both sides."""
    measures = [c for c in PANEL_COLUMNS if c not in KEYS]
    changed = refresh_merge(before, after, KEYS, measures).filter("changed").select(
        *KEYS, F.col("drug_treatment_admissions").alias("admissions_after"), F.col("criminalization_index").alias("index_after"))
    old = before.select(*KEYS, F.col("drug_treatment_admissions").alias("admissions_before"),
                        F.col("criminalization_index").alias("index_before"), F.lit("updated").alias("change"))
    return changed.join(old, KEYS, "left").select(
        *KEYS, F.coalesce("change", F.lit("inserted")).alias("change"), "admissions_before", "admissions_after",
        "index_before", "index_after")


def trusted_panel(panel: DataFrame, arrests: DataFrame, distrusted: DataFrame, incomparable: DataFrame,
                  source: str = "ASR") -> DataFrame:
    """The panel after its source-quality decisions, with rates and index worked out again.

    Arrest counts that a ``distrusted`` state has from ``source`` are blanked;
    their rows stay. ``incomparable`` states have no comparable treatment data
    and are removed. ``arrests`` names the source of each state-year; the other
    two tables have one column ``state``.
    """
    marked = (drop_members(panel, "state", incomparable).join(arrests.select(*KEYS, "source"), KEYS, "left")
              .join(distrusted.select("state", F.lit(True).alias("__distrusted")), "state", "left"))
    marked = marked.withColumn("blanked", F.coalesce(F.col("__distrusted") & (F.col("source") == source)
                                                     & F.col("drug_arrests").isNotNull(), F.lit(False)))
    counted = nullify_where(marked, "drug_arrests", F.col("blanked")).withColumn(
        "arrest_rate", rate_per("drug_arrests", "population"))
    return counted.withColumn("criminalization_index", ratio_index("arrest_rate", "treatment_rate")).select(
        *KEYS, "source", "drug_arrests", "arrest_rate", "treatment_rate", "criminalization_index", "blanked")
