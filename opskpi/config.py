"""Configuration of the weekly KPI jobs.

Every site name, metric name, threshold and rule the operators use lives here, in one frozen
object, so the same operators serve any pair of sites, any report year and any market.
`DEFAULT` holds the values of the two compared fulfilment sites.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Site:
    """A fulfilment site: display name, upper-case code and alias codes that mean the same site."""

    name: str
    code: str
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """One weekly KPI column computed from the long metric store.

    `pick` is ("id", metric_id) or ("name", metric_name). `form` is one of
      - "sum_ratio":  sum over rows of scale * numerator / denominator (undefined ratios skipped)
      - "sum_numerator", "sum_denominator", "sum_target": plain sums, nulls skipped
    """

    column: str
    pick: tuple[str, int | str]
    form: str
    scale: float = 1.0


# The nineteen metric names the weekly KPIs admit, exactly as the metric store spells them.
# Case and spacing matter: the agency names carry two spaces before the bar.
CATALOG_METRICS: tuple[str, ...] = (
    "Labour | Worked | Hours",
    "Labour | Worked | Support | Hours",
    "Labour | Worked | Production | Hours",
    "Quality | Production | Error Rate [W-1]",
    "Quality | Assembly | Error Rate [W-1]",
    "Quality | Kitting | Error Rate [W-1]",
    "Quality | Rolled Box | Error Rate [W-1]",
    "Labour Order Filled | Staff",
    "Labour Order Placed | Staff",
    "Labour Order Filled  | Agency",
    "Labour Order Placed  | Agency",
    "Boxes Produced",
    "Meal Kit Overproduction",
    "Leavers Voluntary | Staff",
    "Leavers Involuntary | Staff",
    "Headcount Active | Staff",
    "Leavers Voluntary  | Agency",
    "Leavers Involuntary  | Agency",
    "Headcount Active  | Agency",
)

# Measures picked by metric id: labour minutes per box (x60), error rates, volumes and targets.
ID_MEASURES: tuple[Measure, ...] = (
    Measure("worked_mpb", ("id", 129), "sum_ratio", 60.0),
    Measure("support_mpb", ("id", 130), "sum_ratio", 60.0),
    Measure("production_mpb", ("id", 131), "sum_ratio", 60.0),
    Measure("production_error_rate", ("id", 50), "sum_ratio"),
    Measure("assembly_error_rate", ("id", 9), "sum_ratio"),
    Measure("kitting_error_rate", ("id", 8), "sum_ratio"),
    Measure("rolled_boxes", ("id", 14), "sum_numerator"),
    Measure("boxes_shipped", ("id", 50), "sum_denominator"),
    Measure("boxes_produced", ("id", 56), "sum_numerator"),
    Measure("overproduction_rate", ("id", 3), "sum_ratio"),
    Measure("worked_mpb_target", ("id", 129), "sum_target"),
    Measure("support_mpb_target", ("id", 130), "sum_target"),
    Measure("production_mpb_target", ("id", 131), "sum_target"),
    Measure("production_error_rate_target", ("id", 50), "sum_target"),
    Measure("assembly_error_rate_target", ("id", 9), "sum_target"),
    Measure("kitting_error_rate_target", ("id", 8), "sum_target"),
)

# Absence: own-staff labour fulfilled (id 114) against ordered (id 111).
ABSENCE_FILLED_ID = 114
ABSENCE_PLACED_ID = 111

# Agency fill rate, picked by name.
AGENCY_FILLED = "Labour Order Filled  | Agency"
AGENCY_PLACED = "Labour Order Placed  | Agency"

# Attrition: (voluntary leavers, involuntary leavers, active headcount) names per workforce.
STAFF_ATTRITION = ("Leavers Voluntary | Staff", "Leavers Involuntary | Staff", "Headcount Active | Staff")
AGENCY_ATTRITION = (
    "Leavers Voluntary  | Agency",
    "Leavers Involuntary  | Agency",
    "Headcount Active  | Agency",
)

# The chart series: metric name -> scale of the summed per-row ratio.
TREND_METRICS: tuple[tuple[str, float], ...] = (
    ("Labour | Worked | Production | Hours", 60.0),
    ("Labour | Worked | Support | Hours", 60.0),
    ("Quality | Assembly | Error Rate [W-1]", 1.0),
    ("Quality | Kitting | Error Rate [W-1]", 1.0),
)

# Order of the weekly KPI columns (measures first, then targets).
KPI_COLUMNS: tuple[str, ...] = (
    "worked_mpb",
    "support_mpb",
    "production_mpb",
    "production_error_rate",
    "assembly_error_rate",
    "kitting_error_rate",
    "rolled_boxes",
    "absence_rate",
    "agency_fill_rate",
    "boxes_shipped",
    "boxes_produced",
    "overproduction_rate",
    "staff_attrition_rate",
    "agency_attrition_rate",
    "worked_mpb_target",
    "support_mpb_target",
    "production_mpb_target",
    "production_error_rate_target",
    "assembly_error_rate_target",
    "kitting_error_rate_target",
)

# KPIs that carry a target; lower is better for all of them.
TARGETED_KPIS: tuple[str, ...] = (
    "worked_mpb",
    "support_mpb",
    "production_mpb",
    "production_error_rate",
    "assembly_error_rate",
    "kitting_error_rate",
)

# Finance cost-site rules, tried in order: (column, values, site), or a nested rule on country
# whose raw-site test picks between two names.
COST_SITE_RULES: tuple[tuple, ...] = (
    ("country_group", ("NORTH",), "Fjordby"),
    ("country", ("KQ",), "Auckmere"),
    ("country", ("UQ",), ("site_raw", ("GRV",), "Greyfield", "UQ-undefined")),
    ("site_raw", ("KX", "KY", "KY-unknown"), "Brenmoor"),
)

# Recruiting (subdivision, office) pairs per site; compared ignoring case and trailing spaces.
RECRUITING_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("CEN AVA", "Central", "Ashby Vale"),
    ("CEN AVA", "Ashby Vale, Central", "Ashby Vale"),
    ("CEN OPS", "Ashby Vale, Central", "Ashby Vale"),
    ("CEN BRM", "Central", "Brenmoor"),
    ("CEN BRM", "Brenmoor, Central", "Brenmoor"),
    ("CEN BRM", "Hollin Cross, Central", "Brenmoor"),
    ("CEN OPS", "Central", "Brenmoor"),
    ("CEN OPS", "Brenmoor, Central", "Brenmoor"),
)


@dataclass(frozen=True)
class KpiConfig:
    """All parameters of the weekly KPI jobs."""

    site_a: Site = Site("Ashby Vale", "AV", ("AX",))
    site_b: Site = Site("Brenmoor", "BR")
    # Packing site of shipped boxes that no sequencing record places.
    default_site_code: str = "BR"

    report_year: int = 2024
    as_of: dt.date = dt.date(2024, 12, 27)
    lookback_weeks: int = 60

    market: str = "cen"
    menu_region: str = "cen"
    cost_cluster: str = "GLOBAL"
    countries: tuple[str, ...] = ("KX", "KY")

    # History floors, as week labels compared as text.
    picklist_floor_week: str = "2022-W01"
    average_price_floor_week: str = "2021-W01"
    order_floor_week: str = "2017-W01"
    ratio_floor_week: str = "2023-W01"
    cost_floor_week: str = "2023-W01"

    # Stock waste rules.
    waste_event_class: str = "STOCK_DELETE"
    waste_reasons: tuple[str, ...] = ("DIS", "DON", "RES")
    excluded_sku_prefixes: tuple[str, ...] = ("CNS", "OPM", "XYZ")
    qty_cap: int = 10_000_000
    # One SKU in one week needs a tighter cap: (week, sku_code, cap).
    sku_week_cap: tuple[str, str, int] = ("2024-W13", "BAK-12-104471-1", 3_000_000)

    excluded_cost_sites: tuple[str, ...] = ("TEST WA", "KX-unknown", "Derrow", "UQ-undefined")
    cost_site_rules: tuple[tuple, ...] = COST_SITE_RULES

    # Recipes whose code contains this marker are test meals.
    test_meal_marker: str = "-TM-"
    # Kit size -> overproduction column.
    kit_columns: tuple[tuple[int, str], ...] = ((2, "kits_2"), (3, "kits_3"), (4, "kits_4"))

    # Shortest span without output that counts as a stop of a line area.
    stop_minutes: int = 30
    off_hours: tuple[int, ...] = (0, 1, 2, 22, 23)
    # Add-on token length -> class column.
    mealkit_addon_length: int = 3
    market_addon_length: int = 4

    recruiting_pairs: tuple[tuple[str, str, str], ...] = RECRUITING_PAIRS
    job_statuses: tuple[str, ...] = ("open", "closed")
    # Business weeks of the historical open-positions series.
    history_first_week: str = "2023-W22"
    history_last_week: str = "2024-W52"

    # Late-row allowance of the streaming hourly throughput, in days.
    stream_late_days: int = 7

    catalog_metrics: tuple[str, ...] = CATALOG_METRICS
    id_measures: tuple[Measure, ...] = field(default=ID_MEASURES)

    @property
    def compared_sites(self) -> tuple[Site, Site]:
        return (self.site_a, self.site_b)

    @property
    def lookback_start(self) -> dt.date:
        """First day of the lookback: as_of minus the lookback weeks."""
        return self.as_of - dt.timedelta(weeks=self.lookback_weeks)

    @property
    def lookback_start_ms(self) -> int:
        """Midnight UTC of the lookback's first day, in epoch milliseconds."""
        start = self.lookback_start
        return int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    @property
    def report_first_week(self) -> str:
        return f"{self.report_year}-W01"

    @property
    def report_last_week(self) -> str:
        return f"{self.report_year}-W53"

    def year_earlier(self) -> KpiConfig:
        """Parameters of the same report 52 weeks before: every window moves, fixed floors and caps stay."""
        return replace(self, as_of=self.as_of - dt.timedelta(weeks=52), report_year=self.report_year - 1)

    @classmethod
    def for_day(cls, day: dt.date, history_weeks: int = 83, **changes) -> KpiConfig:
        """Parameters of a report run on `day`: every window moves with it.

        The report year and the last week of the open-positions series are those of the business
        week that holds the day; the series goes back `history_weeks` weeks.
        """
        from opskpi.functions.weeks import business_week_py  # it reads this module when it loads

        last = business_week_py(day)
        first = business_week_py(day - dt.timedelta(weeks=history_weeks - 1))
        return cls(as_of=day, report_year=int(last[:4]), history_first_week=first, history_last_week=last, **changes)


DEFAULT = KpiConfig()
