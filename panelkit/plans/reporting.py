"""How completely states and agencies report: gaps in their series, coverage, and changes among steady reporters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import panel_spine
from panelkit.operators.sets import stitch_sources
from panelkit.plans.arrests import STUDY_YEARS, drug_detail_records, payload_totals, state_list
from panelkit.plans.covariates import kept_staff


def reporting_gaps(counts: Mapping[str, DataFrame], jurisdictions: DataFrame, years: tuple[int, int] = STUDY_YEARS,
                   low_share: float = 0.25) -> DataFrame:
    """Unbroken runs of years in which a state's count is missing or implausibly low.

    ``counts`` maps a measure to its table ``state, year, count``. A count is
    low below ``low_share`` of the median of the state's counts in its other
    years, so a bad year never lowers its own yardstick. One row per run, with
    its first and last year and how many of its years are missing and low. The
    runs fit ``exclude_by_rules``.
    """
    measured = stitch_sources([df.select("state", "year", F.lit(name).alias("measure"), F.col("count").cast("bigint").alias("count"))
                               for name, df in counts.items()])
    spine = panel_spine(state_list(jurisdictions).select(F.col("juris_name").alias("state")), "state", *years)
    spine = spine.withColumn("measure", F.explode(F.array(*map(F.lit, counts))))
    series = Window.partitionBy("state", "measure")
    rows = spine.join(measured, ["state", "measure", "year"], "left").withColumn(
        "__all", F.collect_list(F.struct("year", "count")).over(series))
    others = F.array_sort(F.transform(F.filter("__all", lambda x: (x["year"] != F.col("year")) & x["count"].isNotNull()),
                                      lambda x: x["count"]))
    rows = rows.withColumn("__others", others)
    n = F.size("__others")
    middle = (F.get("__others", F.floor((n - 1) / 2).cast("int")) + F.get("__others", F.floor(n / 2).cast("int"))) / 2.0
    missing = F.col("count").isNull()
    bad = (rows.select("state", "measure", "year", missing.alias("__missing"),
                       F.when(~missing & (n > 0), F.col("count") < low_share * middle).otherwise(False).alias("__low"))
           .filter(F.col("__missing") | F.col("__low")))
    run = F.col("year") - F.row_number().over(series.orderBy("year"))
    return (bad.withColumn("__run", run).groupBy("state", "measure", "__run")
            .agg(F.min("year").cast("int").alias("year_from"), F.max("year").cast("int").alias("year_to"),
                 F.count_if("__missing").alias("missing_years"), F.count_if("__low").alias("low_years"))
            .drop("__run"))


def matched_staffing(staff: DataFrame, jurisdictions: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Yearly change in sworn officers among the agencies that reported in both years, beside that of all agencies.

    An agency's strength in a state and year is the sum of its officer counts;
    it has none if all are null. ``matched_ratio`` compares the same agencies,
    ``raw_ratio`` whoever reported; a ratio to 0 officers is null.
    """
    strength = (kept_staff(staff, jurisdictions, years).groupBy("state", "ori", "year")
                .agg(F.sum("officer_ct").alias("now")).filter(F.col("now").isNotNull()))
    agency = Window.partitionBy("state", "ori").orderBy("year")
    paired = strength.withColumn("before", F.when(F.lag("year").over(agency) == F.col("year") - 1, F.lag("now").over(agency)))
    matched = F.col("before").isNotNull()
    totals = paired.groupBy("state", "year").agg(
        F.count_if(matched).alias("matched_agencies"), F.sum("before").alias("officers_before"),
        F.sum(F.when(matched, F.col("now"))).alias("officers_now"), F.sum("now").alias("all_now"))
    # A state-year with a matched agency has a row for the year before, so the row before is that year's.
    all_before = F.lag("all_now").over(Window.partitionBy("state").orderBy("year"))
    return (totals.withColumn("all_before", all_before).filter(F.col("matched_agencies") > 0)
            .select("state", "year", "matched_agencies", "officers_before", "officers_now",
                    F.try_divide("officers_now", "officers_before").alias("matched_ratio"),
                    F.try_divide("all_now", "all_before").alias("raw_ratio")))


def arrest_reporting_coverage(staff: DataFrame, lines: DataFrame, jurisdictions: DataFrame,
                              years: tuple[int, int] = (2015, 2019)) -> DataFrame:
    """Share of each state's sworn officers whose agency filed drug-arrest records in the year.

    Both tables are reduced to agencies and years before they meet, so repeated
    arrest lines change nothing. An agency that filed a count of 0 did report.
    """
    filed = (drug_detail_records(lines, jurisdictions, years).select(F.col("agency").alias("ori"), F.col("year").cast("int").alias("year"))
             .distinct().withColumn("filed", F.lit(True)))
    agencies = (kept_staff(staff, jurisdictions, years).groupBy("state", "year", "ori")
                .agg(F.coalesce(F.sum("officer_ct"), F.lit(0)).alias("officers")))
    return (agencies.join(filed, ["ori", "year"], "left").groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("agencies"), F.count("filed").alias("reporting_agencies"),
                 F.sum("officers").alias("officers"),
                 F.coalesce(F.sum(F.when(F.col("filed"), F.col("officers"))), F.lit(0)).alias("reporting_officers"))
            .withColumn("officer_share", F.try_divide("reporting_officers", "officers")))


def payload_year_coverage(payloads: DataFrame, jurisdictions: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Records that each landed payload has for each year, and which years of a state must be fetched again.

    Payloads without a usable record keep their rows with 0 records, and states
    that were never fetched have rows without a payload.
    """
    fetched = payloads.select("state_abbr", "payload_id")
    states = state_list(jurisdictions).select(F.col("abbr").alias("state_abbr"))
    never = states.distinct().join(fetched, "state_abbr", "left_anti").withColumn("payload_id", F.lit(None).cast("bigint"))
    grid = fetched.unionByName(never).withColumn("year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))))
    records = payload_totals(payloads, jurisdictions, years).groupBy("payload_id", "year").agg(F.count(F.lit(1)).alias("records"))
    names = jurisdictions.select(F.col("abbr").alias("state_abbr"), "juris_name").dropDuplicates(["state_abbr"])
    covered = F.col("records") > 0
    state_year = Window.partitionBy("state_abbr", "year")
    return (grid.join(records, ["payload_id", "year"], "left").na.fill(0, ["records"]).join(names, "state_abbr", "left")
            .select("state_abbr", "payload_id", "year", F.coalesce("juris_name", "state_abbr").alias("state"), "records",
                    covered.alias("covered"), (~F.bool_or(covered).over(state_year)).alias("refetch")))
