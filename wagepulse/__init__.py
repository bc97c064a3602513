"""wagepulse: labour-market and price statistics on Spark.

Turns landed retrievals of official statistical series (unemployment, unfilled
vacancies, negotiated wages and consumer prices, per labour-market region) into
validated staging tables, marts, annual summaries, quality checks and
report-ready tables. Every job is a DataFrame transformation keyed by region,
so one plan serves one series or thousands.
"""

from wagepulse.spec import CPI, SERIES, UNEMPLOYMENT, VACANCIES, WAGES, SeriesSpec

__all__ = ["SeriesSpec", "SERIES", "UNEMPLOYMENT", "VACANCIES", "WAGES", "CPI"]
