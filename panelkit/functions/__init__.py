"""Column expressions: text cleaning, number parsing, ratios and class labels."""

from panelkit.functions.categories import (alignment_class, control_class, display_label,
                                           indicator, member_indicator, starts_flag,
                                           threshold_label)
from panelkit.functions.numeric import (log_target, nan_to_null, ratio_index, rate_per,
                                        round_report, share, to_count, to_integer, to_number,
                                        two_way_share)
from panelkit.functions.text import is_blank, normalize_name, strip_footnotes, strip_spaces

__all__ = [
    "alignment_class", "control_class", "display_label", "indicator", "member_indicator",
    "starts_flag", "threshold_label", "log_target", "nan_to_null", "ratio_index", "rate_per",
    "round_report", "share", "to_count", "to_integer", "to_number", "two_way_share",
    "is_blank", "normalize_name", "strip_footnotes", "strip_spaces",
]
