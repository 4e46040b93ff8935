"""Column functions that map raw text to sites and clean supplier names.

Rule lists from the configuration are folded into one `CASE WHEN` chain, so the mapping runs in
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(c: Column | str) -> Column:
    """Text compared the way recruiting data is: case ignored, trailing spaces ignored."""
    return F.lower(F.rtrim(_col(c)))


def clean_supplier(name: Column | str, cfg: KpiConfig = DEFAULT) -> Column:
    """Supplier name without a trailing compared-site code; a null name becomes 'Unmapped'.

    A value whose upper-cased form ends with a space and a compared site's code loses its last
    three characters; anything else (other sites' codes, trailing spaces) stays as stored.
    """
    name = _col(name)
    upper = F.upper(name)
    chain = F.when(name.isNull(), F.lit("Unmapped"))
    for site in cfg.compared_sites:
        suffix = " " + site.code.upper()
        chain = chain.when(upper.endswith(F.lit(suffix)), F.left(name, F.length(name) - len(suffix)))
    return chain.otherwise(name)


def cost_site_matched(country_group: Column | str, country: Column | str, site_raw: Column | str,
                      cfg: KpiConfig = DEFAULT) -> Column:
    """True when one of the cost-site rules recognises the row (nulls never match)."""
    cols = {"country_group": _col(country_group), "country": _col(country), "site_raw": _col(site_raw)}
    hit = F.lit(False)
    for column, values, _ in cfg.cost_site_rules:
        hit = hit | F.coalesce(cols[column].isin(*values), F.lit(False))
    return hit


def cost_site(country_group: Column | str, country: Column | str, site_raw: Column | str,
              cfg: KpiConfig = DEFAULT) -> Column:
    """Site a finance cost row belongs to: the first matching rule, else the raw site."""
    cols = {"country_group": _col(country_group), "country": _col(country), "site_raw": _col(site_raw)}
    chain = None
    for column, values, result in cfg.cost_site_rules:
        if isinstance(result, tuple):
            inner_col, inner_values, yes, no = result
            value = F.when(cols[inner_col].isin(*inner_values), F.lit(yes)).otherwise(F.lit(no))
        else:
            value = F.lit(result)
        test = cols[column].isin(*values)
        chain = F.when(test, value) if chain is None else chain.when(test, value)
    return chain.otherwise(cols["site_raw"])


def opening_site(subdivision: Column | str, office: Column | str, cfg: KpiConfig = DEFAULT) -> Column:
    """Site of a job opening from its recruiting (subdivision, office); null when no pair matches."""
    sub, off = fold_text(subdivision), fold_text(office)
    chain = None
    for pair_sub, pair_office, site in cfg.recruiting_pairs:
        test = (sub == F.lit(pair_sub.lower())) & (off == F.lit(pair_office.lower()))
        chain = F.when(test, F.lit(site)) if chain is None else chain.when(test, F.lit(site))
    return chain


def site_name_of_code(code: Column | str, cfg: KpiConfig = DEFAULT) -> Column:
    """Site name for a compared site's code; null for any other code."""
    code = _col(code)
    chain = None
    for site in cfg.compared_sites:
        chain = F.when(code == site.code, site.name) if chain is None else chain.when(code == site.code, site.name)
    return chain


def canonical_site_code(code: Column | str, cfg: KpiConfig = DEFAULT) -> Column:
    """Packing site code with aliases resolved and untracked (null) boxes given the default site."""
    code = _col(code)
    chain = F.when(code.isNull(), F.lit(cfg.default_site_code))
    for site in cfg.compared_sites:
        if site.aliases:
            chain = chain.when(code.isin(*site.aliases), F.lit(site.code))
    return chain.otherwise(code)
