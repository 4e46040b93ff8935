"""Weekly operations KPIs for fulfilment sites, as Spark DataFrame jobs.

`opskpi.operators` holds the transformations (DataFrames in, DataFrame out), `opskpi.plans`
binds them to source tables in a data folder, `opskpi.streaming` keeps selected results current
as new files arrive, and `opskpi.config` holds every site, metric and threshold.
"""

from opskpi.config import DEFAULT, KpiConfig, Site

__all__ = ["DEFAULT", "KpiConfig", "Site"]
