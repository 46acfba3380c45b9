"""Shared plumbing for the jobs: table access, panel assembly and output folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import admissions as adm
from panelkit.plans import arrests as arr
from panelkit.plans import covariates as cov
from panelkit.plans.panel import PanelInputs, build_panel
from panelkit.sources.tables import read_table


class Tables:
    """Lazy access to the source tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def get(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Table ``name``, pruned to ``columns`` when given."""
        return read_table(self.spark, self.root, name, columns)


def stitched_arrests(t: Tables) -> DataFrame:
    """Agency-record arrests through 2019 followed by report-sheet arrests from 2020."""
    juris = t.get("jurisdictions")
    return arr.arrest_totals_stitched(arr.agency_record_totals(t.get("agency_lines"), juris),
                                      arr.report_totals(t.get("report_rows"), juris))


def demographics(t: Tables) -> DataFrame:
    return cov.demographic_shares(t.get("survey_payloads"))


def panel_inputs(t: Tables, admissions: DataFrame | None = None) -> PanelInputs:
    """The eight derived tables of the panel; ``admissions`` overrides the stored microdata."""
    juris = t.get("jurisdictions")
    governors = t.get("governors")
    admissions = admissions if admissions is not None else t.get("admissions")
    return PanelInputs(
        arrests=stitched_arrests(t),
        admissions=adm.episode_counts(admissions, juris),
        demographics=demographics(t),
        policies=cov.policy_calendar(juris, governors),
        deaths=cov.annual_death_snapshot(t.get("mortality_payloads")),
        prisons=cov.prison_indicator_extract(t.get("prison_history"), juris),
        tenure=cov.tenure_features(juris, governors, t.get("elections")),
        control=cov.control_features(t.get("seats"), governors),
    )


def panel(t: Tables, admissions: DataFrame | None = None) -> DataFrame:
    """The 27-column state-year panel built from the stored source tables."""
    return build_panel(panel_inputs(t, admissions))


# Source tables that the panel is built from.
PANEL_SOURCES = ("admissions", "agency_lines", "elections", "governors", "jurisdictions", "mortality_payloads",
                 "prison_history", "report_rows", "seats", "survey_payloads")


def source_state(t: Tables, names: Sequence[str] = PANEL_SOURCES) -> str:
    """A name for the files of the source tables as they are now: another one once a file is added or rewritten."""
    files = reduce(DataFrame.union, [t.get(n).select("_metadata.file_path", "_metadata.file_size",
                                                     "_metadata.file_modification_time").distinct() for n in names])
    total = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    return files.agg(F.md5(F.concat_ws("|", total, F.count(F.lit(1))))).first()[0]
