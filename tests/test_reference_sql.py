"""Each query with reference SQL returns the same rows as the SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frames import data_dir, diff, duckdb_rows
from panelkit.jobs import ingest, models, panel
from panelkit.plans.sql import all_queries

JOBS = {
    "admissions_by_code_year": ingest.admissions_by_code_year,
    "substance_code_counts": ingest.substance_code_counts,
    "late_arrival_profile": ingest.late_arrival_profile,
    "episode_counts": ingest.episode_counts,
    "unknown_code_audit": ingest.unknown_code_audit,
    "fixed_width_records": ingest.fixed_width_records,
    "agency_offence_mix": ingest.agency_offence_mix,
    "arrest_totals_stitched": ingest.arrest_totals_stitched,
    "payload_totals": ingest.payload_totals,
    "source_reconciliation": ingest.source_reconciliation,
    "agency_record_totals": ingest.agency_record_totals,
    "report_section_rows": ingest.report_section_rows,
    "report_totals": ingest.report_totals,
    "policy_calendar": ingest.policy_calendar,
    "prison_indicator_extract": ingest.prison_indicator_extract,
    "control_features": ingest.control_features,
    "leg_control_counts": ingest.leg_control_counts,
    "annual_death_snapshot": ingest.annual_death_snapshot,
    "demographic_shares": ingest.demographic_shares,
    "staffing_rates": ingest.staffing_rates,
    "tenure_features": ingest.tenure_features,
    "build_panel": panel.build_panel_job,
    "entity_scorecard": panel.entity_scorecard,
    "orientation_counts": panel.orientation_counts,
    "index_histogram": panel.index_histogram,
    "period_coverage": panel.period_coverage,
    "staffing_index_panel": panel.staffing_index_panel,
    "analysis_rows": panel.analysis_rows_job,
    "weighted_trend": panel.weighted_trend,
    "panel_describe": panel.panel_describe,
    "exclusion_filter": panel.exclusion_filter,
    "attrition": panel.attrition,
    "null_profile": panel.null_profile,
    "distinct_profile": panel.distinct_profile,
    "correlation_matrix": panel.correlation_matrix,
    "top_index_rows": panel.top_index_rows,
    "bottom_index_rows": panel.bottom_index_rows,
    "entity_trends": panel.entity_trends,
    "log_index_labels": panel.log_index_labels,
    "panel_refresh_merge": panel.panel_refresh_merge,
    "panel_report": panel.panel_report,
    "feature_frame": models.feature_frame,
    "fold_assignment": models.fold_assignment,
    "standardized_features": models.standardized_features,
    "trend_line": models.trend_line,
}


def test_every_sql_file_has_a_job():
    assert set(all_queries()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_queries()))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(all_queries()[name], folder)
    assert list(df.columns) == cols
    assert diff(got, expected) == []
