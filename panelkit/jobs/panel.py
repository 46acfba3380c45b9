"""Panel jobs: build, merge, filter and profile the state-year panel.

Each job reads the stored source tables under ``root``. Jobs that read the
panel more than once write it to a fresh folder under the shared checkpoint
root first, so the raw sources are scanned once per job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.jobs.common import Tables, panel, panel_inputs, source_state
from panelkit.operators import aggregates as agg
from panelkit.operators.filters import exclude_by_rules
from panelkit.operators.joins import assert_unique
from panelkit.plans import admissions as adm
from panelkit.plans import covariates as cov
from panelkit.plans import profile as prof
from panelkit.plans.panel import KEYS, PANEL_COLUMNS, analysis_rows, build_panel, panel_changes, refreshed_panel
from panelkit.session import checkpoint_root
from panelkit.sources.sinks import write_and_read
from panelkit.sources.versions import TableVersions

# Admission records received before this instant make up the first stored panel; a refresh follows every year.
FIRST_CUTOFF = "2023-01-01 00:00:00"
LATER_CUTOFFS = ("2024-01-01 00:00:00", "2025-01-01 00:00:00")


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel built from the sources under ``root`` and written once for this job."""
    return write_and_read(panel(Tables(spark, root)), "panel")


def stored_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analysis_rows(stored_panel(spark, root))


def build_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """The 27-column state-year panel, keys checked for repeats, written as a table."""
    return write_and_read(assert_unique(panel(Tables(spark, root)), KEYS, "panel"), "panel")


def store_panel_versions(spark: SparkSession, root: str, cutoffs: Sequence[str | None],
                         store: str | None = None) -> list[DataFrame]:
    """The panel as of each cutoff, kept as versions of one stored table.

    A version counts the admission rows received before its cutoff, all rows
    for None. The first one is built from all sources; each later one recounts
    only the state-years that rows received since then belong to and merges
    them into the version before. Versions that are stored already are read, so
    a run that was stopped goes on where it left off. ``store`` is the folder
    of the table; by default it belongs to the source files as they are now,
    and changed sources start a new one.
    """
    t = Tables(spark, root)
    versions = TableVersions(spark, store or f"{checkpoint_root(spark)}/panelkit/panel_versions/{source_state(t)}")
    admissions, inputs, before, since, out = t.get("admissions"), panel_inputs(t), None, None, []
    for cutoff in cutoffs:
        name = cutoff or "all"
        received = admissions if cutoff is None else admissions.filter(F.col("received_at") < F.to_timestamp(F.lit(cutoff)))
        if name in versions.folders():
            before = versions.read(name)
        elif before is None:
            before = versions.add(name, panel(t, admissions=received))
        else:
            late = received.filter(F.coalesce(F.col("received_at") >= F.to_timestamp(F.lit(since)), F.lit(True)))
            before = versions.add(name, refreshed_panel(
                before, adm.recounted_episodes(received, late, t.get("jurisdictions")), inputs))
        since = cutoff
        out.append(before)
    return out


def panel_refresh_merge(spark: SparkSession, root: str, cutoff: str = FIRST_CUTOFF, store: str | None = None) -> DataFrame:
    """The stored panel once late admissions are merged in, and whether each state-year changed since ``cutoff``.

    See ``store_panel_versions`` for the stored table and for what happens after a stop.
    """
    first, last = store_panel_versions(spark, root, (cutoff, None), store)
    changed = panel_changes(first, last).select(*KEYS, F.lit(True).alias("changed"))
    return last.join(changed, KEYS, "left").select(
        *KEYS, "treatment_rate", "criminalization_index", F.coalesce("changed", F.lit(False)).alias("changed"))


def panel_version_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """State-years that each yearly refresh of the stored panel added or changed, with the values before and after."""
    versions = store_panel_versions(spark, root, (FIRST_CUTOFF, *LATER_CUTOFFS, None), store)
    steps = [panel_changes(*pair).select(F.lit(i).alias("version"), "*")
             for i, pair in enumerate(zip(versions, versions[1:]), 1)]
    return reduce(DataFrame.unionByName, steps)


def staffing_index_panel(spark: SparkSession, root: str) -> DataFrame:
    """Police staffing against the criminalization index, per state."""
    t = Tables(spark, root)
    p = stored_panel(spark, root)
    staffing = cov.staffing_rates(t.get("agency_staff"), t.get("jurisdictions"), cov.demographic_shares(
        t.get("survey_payloads")))
    return prof.staffing_index(p, staffing)


def quality_rules(jurisdictions: DataFrame) -> DataFrame:
    """Two quality rules built from the code list: the jurisdiction with code 6 from 2021 on,
    and the whole of the state that comes first by name.

    Columns ``state, year_from, year_to``; a null bound is open.
    """
    states = jurisdictions.filter(F.col("kind") == "state")
    from_2021 = jurisdictions.filter(F.col("fips") == 6).select(
        F.col("juris_name").alias("state"), F.lit(2021).alias("year_from"), F.lit(None).cast("int").alias("year_to"))
    first = (states.agg(F.min("juris_name").alias("state"))
             .select("state", F.lit(None).cast("int").alias("year_from"), F.lit(None).cast("int").alias("year_to")))
    return from_2021.unionByName(first)


def exclusion_filter(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows matched by no quality rule (see ``quality_rules``)."""
    t = Tables(spark, root)
    return exclude_by_rules(panel(t), quality_rules(t.get("jurisdictions"))).select(
        "state", "year", "criminalization_index")


def entity_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Mean index and rates per state, with code, orientation label and rank."""
    t = Tables(spark, root)
    return prof.entity_scorecard(analysis_rows(panel(t)), t.get("jurisdictions"))


def analysis_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows complete in the columns the descriptive analysis needs."""
    return analysis_rows(panel(Tables(spark, root))).select(
        "state", "year", "population", "arrest_rate", "treatment_rate", "criminalization_index")


def attrition(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each successive filter from the panel to model-ready rows."""
    return prof.attrition(panel(Tables(spark, root)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per panel column."""
    return agg.null_profile(panel(Tables(spark, root)), PANEL_COLUMNS).select(
        "column", F.col("nulls").cast("bigint"))


def period_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Non-null state rows per year for each source table feeding the panel."""
    t = Tables(spark, root)
    i = panel_inputs(t)
    return prof.period_coverage({"arrests": i.arrests, "admissions": i.admissions, "demographics": i.demographics,
                                 "deaths": i.deaths, "prisons": i.prisons, "control": i.control})


def distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct states and the ordered list of years of the analysis rows."""
    a = analysis_rows(panel(Tables(spark, root)))
    return agg.distinct_profile(a, "state", "year").select(
        F.col("rows").cast("bigint"), F.col("states").cast("bigint"), F.col("years").cast("array<int>"))


def panel_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the key panel measures."""
    return prof.panel_describe(analysis_rows(panel(Tables(spark, root))))


def index_histogram(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Forty equal-width bins of the criminalization index, empty bins included."""
    return agg.histogram(stored_analysis(spark, root), prof.INDEX, bins)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlations among nine panel measures, lower triangle."""
    return agg.correlation_matrix(analysis_rows(panel(Tables(spark, root))), prof.CORRELATED)


def weighted_trend(spark: SparkSession, root: str) -> DataFrame:
    """Population-weighted national arrest and treatment rates and mean index per year."""
    return prof.weighted_trend(analysis_rows(panel(Tables(spark, root))))


def top_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten state-years with the highest criminalization index."""
    return prof.index_rows(analysis_rows(panel(Tables(spark, root))), 10, largest=True)


def bottom_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten state-years with the lowest criminalization index."""
    return prof.index_rows(analysis_rows(panel(Tables(spark, root))), 10, largest=False)


def orientation_counts(spark: SparkSession, root: str) -> DataFrame:
    """States on each side of the index threshold and their share."""
    return prof.orientation_counts(entity_scorecard(spark, root))


def entity_trends(spark: SparkSession, root: str) -> DataFrame:
    """A separate least-squares line of the raw index on year for each state."""
    return prof.entity_trends(analysis_rows(panel(Tables(spark, root))))


def log_index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Natural-log index label of every analysis row with a positive index."""
    return prof.log_index_labels(analysis_rows(panel(Tables(spark, root))))


def panel_report(spark: SparkSession, root: str) -> DataFrame:
    """The descriptive report as long section-key-metric-value rows, written as a table."""
    t = Tables(spark, root)
    a = stored_analysis(spark, root)
    report = prof.panel_report(
        counts=agg.distinct_profile(a, "state", "year"),
        describe=prof.panel_describe(a),
        top=prof.index_rows(a, 10, largest=True),
        bottom=prof.index_rows(a, 10, largest=False),
        scorecard=prof.entity_scorecard(a, t.get("jurisdictions")),
        trend=prof.weighted_trend(a),
    )
    return write_and_read(report, "panel_report")


def episode_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Episode counts per state and year (the admissions side of the panel)."""
    t = Tables(spark, root)
    return adm.episode_counts(t.get("admissions"), t.get("jurisdictions"))


__all__ = ["build_panel", "build_panel_job", "stored_panel"]
