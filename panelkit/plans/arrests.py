"""Drug arrests per state and year from agency records, report sheets and payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import to_count
from panelkit.functions.text import strip_footnotes, strip_spaces
from panelkit.operators.aggregates import total_or_parts
from panelkit.operators.filters import filter_records
from panelkit.operators.sets import stitch_sources
from panelkit.operators.windows import fill_down
from panelkit.sources.fixed_width import parse_agency_lines
from panelkit.sources.payloads import json_measure, json_unwrap

STUDY_YEARS = (2015, 2022)
# Offence codes of drug arrests: 18 all drug abuse violations (the total),
# 180 sale and manufacture, 185 possession (the two parts).
DRUG_TOTAL_CODE = "18"
DRUG_PART_CODES = ("180", "185")
DETAIL_RECORD_TYPE = "3"
# Title cells of a report sheet that are never section labels; the fourth
# title carries the sheet's year.
REPORT_TITLES = ("State", "Table 69", "Arrests")
REPORT_YEAR_TITLE = "by State, "
REPORT_TOTAL_ROW = "Total all ages"
REPORT_NOT_LABEL_PREFIXES = ("NOTE", "DOES")
REPORT_COUNT_CELL = 22  # 0-based position of the arrest count in a sheet row
# Payload keys: the period keys in order of preference, then the value keys.
PAYLOAD_PERIOD_KEYS = ("year", "data_year")
PAYLOAD_VALUE_KEYS = ("actual", "Drug/Narcotic Offenses")


def state_list(jurisdictions: DataFrame) -> DataFrame:
    """Jurisdictions of kind ``state``: the entities of the panel."""
    return jurisdictions.filter(F.col("kind") == "state")


def _years(df: DataFrame, col: str, years: tuple[int, int] | None) -> DataFrame:
    return df if years is None else df.filter(F.col(col).between(*years))


def fixed_width_records(lines: DataFrame) -> DataFrame:
    """Every agency line of at least 25 bytes, sliced into its fields and counter total."""
    parsed = parse_agency_lines(lines.select("line_id", "file_name", "year", "line_no", "line"))
    return parsed.select("line_id", "file_name", "year", "line_no", "record_type", "state_code", "agency",
                         "offence", "agency_name", "counter_total")


def drug_detail_records(lines: DataFrame, jurisdictions: DataFrame,
                        years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Detail records of drug offences for known states, with the state's name.

    The year filter reaches the Parquet scan; the cheap line tests run before
    the 44 counters are summed.
    """
    states = state_list(jurisdictions).select(F.col("asr_code").alias("state_code"),
                                              F.col("juris_name").alias("state"))
    parsed = parse_agency_lines(_years(lines.select("file_name", "year", "line_no", "line"), "year", years))
    kept = filter_records(parsed, DETAIL_RECORD_TYPE, (DRUG_TOTAL_CODE, *DRUG_PART_CODES), code_col="offence")
    return kept.join(states, "state_code", "inner").select(
        "file_name", "year", "line_no", "state", "agency", "offence", F.col("counter_total").alias("count"))


def agency_drug_counts(lines: DataFrame, jurisdictions: DataFrame,
                       years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """The drug count of each agency in each file.

    Within a file the last record (largest ``line_no``) per agency and offence
    wins. An agency's count is its total-code record if present (even 0), else
    the sum of the part codes. Columns: ``file_name, year, state, agency,
    drug_count, total_count, parts_count``.
    """
    records = drug_detail_records(lines, jurisdictions, years)
    keys = ["file_name", "year", "state", "agency"]
    per_agency = total_or_parts(records, keys, code="offence", value="count", order="line_no",
                                total=DRUG_TOTAL_CODE, parts=DRUG_PART_CODES, out="drug_count")
    parts = F.lit(0).cast("bigint")
    for i in range(len(DRUG_PART_CODES)):
        parts = parts + F.coalesce(F.col(f"__part_{i}"), F.lit(0))
    return per_agency.select(*keys, "drug_count", F.col("__total").alias("total_count"),
                             parts.alias("parts_count"))


def agency_record_totals(lines: DataFrame, jurisdictions: DataFrame,
                         years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Drug arrests per state and year from fixed-width agency records (source ``ASR``)."""
    counts = agency_drug_counts(lines, jurisdictions, years)
    return (counts.groupBy("state", "year").agg(F.sum("drug_count").cast("bigint").alias("drug_arrests"))
            .select("state", F.col("year").cast("int"), "drug_arrests", F.lit("ASR").alias("source")))


def agency_arrest_quantiles(lines: DataFrame, jurisdictions: DataFrame,
                            years: tuple[int, int] | None = STUDY_YEARS, accuracy: int = 10000) -> DataFrame:
    """Per year: agency-file count and approximate 0.5, 0.9, 0.99 quantiles of agency drug counts.

    ``percentile_approx`` keeps a bounded sketch per group, so a year with
    millions of agencies still fits one task; ``accuracy`` 10000 means a rank
    error of at most 0.01% of the group.
    """
    counts = agency_drug_counts(lines, jurisdictions, years)
    q = F.percentile_approx("drug_count", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("year").agg(F.count(F.lit(1)).alias("agencies"), q.alias("q"))
            .select(F.col("year").cast("int"), "agencies", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def agency_offence_mix(lines: DataFrame, jurisdictions: DataFrame,
                       years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """How agencies report: ``total``, ``total_zero_parts`` (total 0, parts positive) or ``parts_only``."""
    counts = agency_drug_counts(lines, jurisdictions, years)
    pattern = (F.when(F.col("total_count").isNull(), F.lit("parts_only"))
                .when((F.col("total_count") == 0) & (F.col("parts_count") > 0), F.lit("total_zero_parts"))
                .otherwise(F.lit("total")))
    return (counts.withColumn("pattern", pattern).groupBy("year", "pattern")
            .agg(F.count(F.lit(1)).alias("agencies"), F.sum("drug_count").cast("bigint").alias("arrests"))
            .select(F.col("year").cast("int"), "pattern", "agencies", "arrests"))


def classify_report_row(cells: Column, year: Column) -> tuple[Column, Column]:
    """(section label or null, is total row) of one report sheet row.

    The first cell is a label unless it is blank, a title (including the
    sheet's year title) or a note; the label is the cell without footnote
    digits and commas. A row is a total row when its second cell contains
    the total-row text.
    """
    c0, c1 = F.try_element_at(cells, F.lit(1)), F.try_element_at(cells, F.lit(2))
    trimmed = strip_spaces(c0)
    titles = F.array(*[F.lit(t) for t in REPORT_TITLES], F.concat(F.lit(REPORT_YEAR_TITLE), year.cast("string")))
    candidate = c0.isNotNull() & (trimmed != "") & ~F.array_contains(titles, trimmed)
    cleaned = strip_footnotes(c0)
    not_label = F.lit(False)
    for prefix in REPORT_NOT_LABEL_PREFIXES:
        not_label = not_label | cleaned.startswith(prefix)
    label = F.when(candidate & cleaned.isNotNull() & ~not_label, cleaned)
    return label, F.coalesce(c1.contains(REPORT_TOTAL_ROW), F.lit(False))


def report_section_rows(rows: DataFrame) -> DataFrame:
    """Classify report sheet rows and carry the section label down each sheet.

    ``section`` is the cleaned label of the row or the latest one above it in
    the same file; ``value`` is the count of a total row (0 when unreadable).
    """
    cells = F.col("cells")
    count_cell = F.try_element_at(cells, F.lit(REPORT_COUNT_CELL + 1))
    label, is_total = classify_report_row(cells, F.col("year"))
    sheet = rows.dropDuplicates(["file_name", "row_no"]).select(
        "file_name", "row_no", "year", "cells", label.alias("__label"))
    filled = fill_down(sheet, "__label", ["file_name"], ["row_no"], out="section")
    return filled.select("file_name", F.col("row_no").cast("int"), F.col("year").cast("int"), "section",
                         F.col("__label").isNotNull().alias("is_label"), is_total.alias("is_total"),
                         F.when(is_total, to_count(count_cell)).alias("value"))


def report_totals(rows: DataFrame, jurisdictions: DataFrame,
                  years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Drug arrests per state and year from report sheets (source ``Table69``).

    A year's count is the sum over its sheets of the total rows under each
    state's section.
    """
    classified = report_section_rows(_years(rows, "year", years))
    names = state_list(jurisdictions).select(F.upper("juris_name").alias("section"),
                                             F.col("juris_name").alias("state"))
    totals = classified.filter(F.col("is_total") & F.col("section").isNotNull()).join(names, "section", "inner")
    return (totals.groupBy("state", "year").agg(F.sum("value").cast("bigint").alias("drug_arrests"))
            .select("state", "year", "drug_arrests", F.lit("Table69").alias("source")))


def payload_totals(payloads: DataFrame, jurisdictions: DataFrame,
                   years: tuple[int, int] | None = STUDY_YEARS) -> DataFrame:
    """Yearly arrest counts from landed JSON payloads of mixed shapes (source ``API``).

    Lists and ``{"data": [...]}`` envelopes give their object elements; other
    shapes give nothing. Repeated payloads give repeated rows.
    """
    records = json_unwrap(payloads, "body", keep=["payload_id", "state_abbr"])
    period, value = json_measure(F.col("record"), PAYLOAD_PERIOD_KEYS, PAYLOAD_VALUE_KEYS)
    measured = (records.select("payload_id", "record_no", "state_abbr", period.alias("year"), value.alias("value"))
                .filter(F.col("year").isNotNull() & F.col("value").isNotNull()))
    measured = _years(measured, "year", years)
    names = (jurisdictions.select(F.col("abbr").alias("state_abbr"), F.col("juris_name"))
             .dropDuplicates(["state_abbr"]))
    return (measured.join(names, "state_abbr", "left")
            .select(F.col("payload_id").cast("bigint"), "record_no",
                    F.coalesce("juris_name", "state_abbr").alias("state"), "state_abbr",
                    F.col("year").cast("int"), F.col("value").try_cast("bigint").alias("drug_arrests"),
                    F.lit("API").alias("source")))


def arrest_totals_stitched(asr: DataFrame, table69: DataFrame, asr_years: tuple[int, int] = (2015, 2019),
                           table_years: tuple[int, int] = (2020, 2022)) -> DataFrame:
    """One arrest series: agency records for the early years, report sheets for the later ones."""
    cols = ["state", "year", "drug_arrests", "source"]
    return stitch_sources([asr.filter(F.col("year").between(*asr_years)).select(*cols),
                           table69.filter(F.col("year").between(*table_years)).select(*cols)])


def source_reconciliation(asr: DataFrame, table69: DataFrame, api: DataFrame) -> DataFrame:
    """Agency-record, report-sheet and payload counts side by side per state and year.

    ``spread`` is the largest minus the smallest present count (null with
    fewer than two); ``sources`` counts the present ones.
    """
    a = asr.select("state", "year", F.col("drug_arrests").alias("asr"))
    t = table69.select("state", "year", F.col("drug_arrests").alias("table69"))
    p = api.groupBy("state", "year").agg(F.sum("drug_arrests").cast("bigint").alias("api"))
    j = a.join(t, ["state", "year"], "full").join(p, ["state", "year"], "full")
    present = (F.col("asr").isNotNull().cast("int") + F.col("table69").isNotNull().cast("int")
               + F.col("api").isNotNull().cast("int"))
    spread = F.when(present >= 2, F.greatest("asr", "table69", "api") - F.least("asr", "table69", "api"))
    return j.select("state", F.col("year").cast("int"), "asr", "table69", "api",
                    spread.cast("bigint").alias("spread"), present.cast("int").alias("sources"))
