"""A Spark warehouse for border-arrival records.

Raw arrival records, the code-label file, an airport listing, city
demographics and city temperatures become a typed star schema (one fact, six
dimensions) that is checked, profiled and queried. Everything runs as Spark
DataFrame and SQL plans; see :mod:`arrivals_warehouse.jobs` for the runnable jobs.
"""

__version__ = "0.1.0"
