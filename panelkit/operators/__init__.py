"""Generic DataFrame operators over (entity, period) panels and microdata."""

from panelkit.operators.aggregates import (attrition, conditional_counts, correlation_matrix, coverage,
                                           describe, distinct_profile, group_count, group_mean, group_sum,
                                           group_trends, histogram, keep_last, null_profile, target_moments,
                                           total_or_parts, value_counts, weighted_mean)
from panelkit.operators.columns import conform_columns, dummies, flatten_lookup, group_dummies, interactions
from panelkit.operators.filters import (complete_cases, drop_members, exclude_by_rules, filter_range,
                                        filter_records, keep_members, nullify_where, select_snapshot)
from panelkit.operators.joins import (align_facts, asof_prior, assert_unique,
                                      effective_flag, enrich, lookup_code, panel_spine)
from panelkit.operators.ordering import arg_max, bottom_k, rank_entities, sort_panel, top_k
from panelkit.operators.sets import stitch_sources
from panelkit.operators.windows import fill_down, signed_streak

__all__ = [
    "attrition", "conditional_counts", "correlation_matrix", "coverage", "describe", "distinct_profile",
    "group_count", "group_mean", "group_sum", "group_trends", "histogram", "keep_last", "null_profile",
    "target_moments", "total_or_parts", "value_counts", "weighted_mean", "complete_cases", "drop_members",
    "exclude_by_rules", "filter_range", "keep_members", "nullify_where", "select_snapshot", "align_facts",
    "asof_prior", "assert_unique", "effective_flag", "enrich", "lookup_code",
    "panel_spine", "arg_max", "bottom_k", "rank_entities", "sort_panel", "top_k", "stitch_sources",
    "fill_down", "signed_streak", "conform_columns", "dummies", "flatten_lookup", "group_dummies",
    "interactions", "filter_records",
]
