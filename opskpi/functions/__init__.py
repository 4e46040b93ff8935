"""Column functions: business weeks, site and supplier rules, aggregate forms."""

from opskpi.functions.aggregates import (
    latest_per_key,
    ratio_of_sums,
    safe_ratio,
    null_spread_join,
    sum_of_ratios,
)
from opskpi.functions.rules import (
    canonical_site_code,
    clean_supplier,
    cost_site,
    cost_site_matched,
    fold_text,
    opening_site,
    site_name_of_code,
)
from opskpi.functions.weeks import (
    business_week,
    business_week_of_ms,
    business_week_py,
    utc_date_of_ms,
    week_calendar,
    week_end,
    week_index,
    week_monday,
    week_start,
    week_start_py,
)

__all__ = [
    "business_week", "business_week_of_ms", "business_week_py", "canonical_site_code",
    "clean_supplier", "cost_site", "cost_site_matched", "fold_text", "latest_per_key",
    "opening_site", "ratio_of_sums", "safe_ratio", "site_name_of_code", "null_spread_join",
    "sum_of_ratios", "utc_date_of_ms", "week_calendar", "week_end", "week_index", "week_monday",
    "week_start", "week_start_py",
]
