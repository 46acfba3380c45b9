"""Jobs on the quality of the sources: what was reported, what can be trusted, and what that changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.jobs.common import Tables, panel_inputs, stitched_arrests
from panelkit.jobs.panel import stored_panel
from panelkit.operators.filters import exclude_by_rules
from panelkit.plans import admissions as adm
from panelkit.plans import landed_files, profile, reporting
from panelkit.plans import panel as pan
from panelkit.plans.arrests import state_list
from panelkit.sources.fixed_width import raw_lines
from panelkit.sources.sinks import write_and_read

# Exclusion lists as (position of the state by numeric code, first year, last year); open years remove the whole state.
# The descriptive analysis excludes single years, the charts whole states.
EXCLUSION_LISTS = {
    "none": [],
    "analysis": [(1, 2022, 2022), (2, 2017, 2021), (3, 2020, 2021)],
    "charts": [(1, None, None), (2, None, None), (3, 2020, 2021)],
}


def states_by_code(jurisdictions: DataFrame) -> DataFrame:
    """``state, position`` of every state in the order of its numeric code, from 1."""
    return state_list(jurisdictions).select(F.col("juris_name").alias("state"),
                                            F.row_number().over(Window.orderBy("fips")).alias("position"))


def reporting_gap_rules(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion rules from the data: runs of years without plausible arrest or admission counts of a state."""
    t = Tables(spark, root)
    juris = t.get("jurisdictions")
    counts = {"arrests": stitched_arrests(t).withColumnRenamed("drug_arrests", "count"),
              "admissions": adm.episode_counts(t.get("admissions"), juris).withColumnRenamed("drug_treatment_admissions", "count")}
    return reporting.reporting_gaps(counts, juris)


def matched_agency_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change in sworn officers among agencies that reported in both years."""
    t = Tables(spark, root)
    return reporting.matched_staffing(t.get("agency_staff"), t.get("jurisdictions"))


def arrest_reporting_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each state's sworn officers whose agency filed drug-arrest records that year."""
    t = Tables(spark, root)
    return reporting.arrest_reporting_coverage(t.get("agency_staff"), t.get("agency_lines"), t.get("jurisdictions"))


def payload_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """States and years that each landed arrest payload covers, and those to be fetched again."""
    t = Tables(spark, root)
    return reporting.payload_year_coverage(t.get("arrest_payloads"), t.get("jurisdictions"))


def trusted_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel without the first state's agency-record arrests and without the second state, by numeric code."""
    t = Tables(spark, root)
    inputs = panel_inputs(t)
    inputs = replace(inputs, arrests=write_and_read(inputs.arrests, "arrest_totals"))  # read for the panel and the sources
    states = states_by_code(t.get("jurisdictions"))
    return pan.trusted_panel(pan.build_panel(inputs), inputs.arrests, states.filter("position = 1").select("state"),
                             states.filter("position = 2").select("state"))


def ranking_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Mean index and rank of each state under the exclusion lists of the analysis and of the charts."""
    juris = Tables(spark, root).get("jurisdictions")
    panel, states = stored_panel(spark, root), write_and_read(states_by_code(juris), "states_by_code")

    def scorecard(rules: list[tuple[int, int | None, int | None]]) -> DataFrame:
        listed = spark.createDataFrame(rules, "position int, year_from int, year_to int").join(states, "position")
        return profile.entity_scorecard(pan.analysis_rows(exclude_by_rules(panel, listed)), juris)

    return profile.ranking_sensitivity({name: scorecard(rules) for name, rules in EXCLUSION_LISTS.items()}, "none")


def agency_file_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Account of every line of the agency files below ``path``; unusable lines go to a quarantine table.

    Files lie in folders ``year=<year>/file_name=<name>``.
    """
    lines = raw_lines(spark, path, "year int, file_name string")
    write_and_read(landed_files.unusable_lines(lines), "agency_line_quarantine")
    return landed_files.file_ledger(lines)
