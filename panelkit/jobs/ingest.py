"""Ingestion jobs: each reads the stored source tables under ``root`` and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.jobs.common import Tables, demographics, stitched_arrests
from panelkit.plans import admissions as adm
from panelkit.plans import arrests as arr
from panelkit.plans import covariates as cov
from panelkit.sources.sinks import write_and_read


def agency_record_totals(spark: SparkSession, root: str) -> DataFrame:
    """Drug arrests per state and year parsed from fixed-width agency records."""
    t = Tables(spark, root)
    return arr.agency_record_totals(t.get("agency_lines"), t.get("jurisdictions"))


def fixed_width_records(spark: SparkSession, root: str) -> DataFrame:
    """Every agency line sliced into its fixed fields and counter total."""
    return arr.fixed_width_records(Tables(spark, root).get("agency_lines"))


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Drug arrests per state and year from headerless report sheets."""
    t = Tables(spark, root)
    return arr.report_totals(t.get("report_rows"), t.get("jurisdictions"))


def report_section_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each report sheet row classified, with its section label carried down."""
    return arr.report_section_rows(Tables(spark, root).get("report_rows"))


def payload_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly arrest counts flattened from landed JSON payloads, written one folder per year."""
    t = Tables(spark, root)
    out = arr.payload_totals(t.get("arrest_payloads"), t.get("jurisdictions"))
    return write_and_read(out, "payload_totals", partition_by="year")


def arrest_totals_stitched(spark: SparkSession, root: str) -> DataFrame:
    """One arrest series per state and year, written as the combined arrests table."""
    return write_and_read(stitched_arrests(Tables(spark, root)), "arrest_totals_stitched")


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Agency-record, report-sheet and payload arrest counts compared per state and year."""
    t = Tables(spark, root)
    juris = t.get("jurisdictions")
    return arr.source_reconciliation(arr.agency_record_totals(t.get("agency_lines"), juris),
                                     arr.report_totals(t.get("report_rows"), juris),
                                     arr.payload_totals(t.get("arrest_payloads"), juris))


def agency_arrest_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate yearly distribution of per-agency drug arrest totals."""
    t = Tables(spark, root)
    return arr.agency_arrest_quantiles(t.get("agency_lines"), t.get("jurisdictions"))


def agency_offence_mix(spark: SparkSession, root: str) -> DataFrame:
    """How agencies report drug offences, per year."""
    t = Tables(spark, root)
    return arr.agency_offence_mix(t.get("agency_lines"), t.get("jurisdictions"))


def episode_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-substance and drug treatment admissions per state and year, written as a table."""
    t = Tables(spark, root)
    out = adm.episode_counts(t.get("admissions", ["episode_id", "admyr", "stfips", "alcdrug"]),
                             t.get("jurisdictions"))
    return write_and_read(out, "episode_counts")


def unknown_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Admission rows whose codes cannot be placed: quarantined, then counted per reason and code."""
    t = Tables(spark, root)
    quarantine = write_and_read(adm.audit_reasons(t.get("admissions"), t.get("jurisdictions")),
                                "unknown_code_quarantine")
    return adm.audit_summary(quarantine)


def admissions_by_code_year(spark: SparkSession, root: str) -> DataFrame:
    """Stored admission rows per raw jurisdiction code and year."""
    return adm.admissions_by_code_year(Tables(spark, root).get("admissions", ["stfips", "admyr"]))


def substance_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the substance class code, most frequent first."""
    return adm.substance_code_counts(Tables(spark, root).get("admissions", ["alcdrug"]))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct admission episodes per admission year and arrival lag."""
    return adm.late_arrival_profile(Tables(spark, root).get("admissions", ["episode_id", "admyr", "received_at"]))


def demographic_shares(spark: SparkSession, root: str) -> DataFrame:
    """Population, income and demographic shares per state and year, written one folder per year."""
    return write_and_read(demographics(Tables(spark, root)), "demographic_shares", partition_by="year")


def annual_death_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """December twelve-month-ending overdose deaths per state and year."""
    return cov.annual_death_snapshot(Tables(spark, root).get("mortality_payloads"))


def prison_indicator_extract(spark: SparkSession, root: str) -> DataFrame:
    """Prison population and supplied incarceration rate per state and year."""
    t = Tables(spark, root)
    return cov.prison_indicator_extract(t.get("prison_history"), t.get("jurisdictions"))


def staffing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sworn officers per state and year and per 100,000 residents."""
    t = Tables(spark, root)
    return cov.staffing_rates(t.get("agency_staff"), t.get("jurisdictions"), demographics(t))


def policy_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Legalisation and governor-party flags for every state and study year."""
    t = Tables(spark, root)
    return cov.policy_calendar(t.get("jurisdictions"), t.get("governors"))


def tenure_features(spark: SparkSession, root: str) -> DataFrame:
    """Signed governor-party streak and prior presidential vote share per state and year."""
    t = Tables(spark, root)
    return cov.tenure_features(t.get("jurisdictions"), t.get("governors"), t.get("elections"))


def control_features(spark: SparkSession, root: str) -> DataFrame:
    """Legislative control, seat shares and governor-legislature alignment per state and year."""
    t = Tables(spark, root)
    return cov.control_features(t.get("seats"), t.get("governors"))


def leg_control_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each legislative control class occurs, most frequent first."""
    from panelkit.operators.aggregates import value_counts
    from pyspark.sql import functions as F
    t = Tables(spark, root)
    counts = value_counts(cov.control_features(t.get("seats"), t.get("governors")), "leg_control")
    return counts.select("leg_control", "rows", F.col("rank").cast("int"))
