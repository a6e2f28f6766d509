"""gridcast: weather-driven power-price analytics on Spark.

Site-level weather readings and market payloads become regionally weighted
hourly series, which are audited, cleaned, kept current incrementally, and fed
to forecasts, backtests and what-if sun and wind scenarios. Every operator is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`gridcast.plans` bind them
to a folder of Parquet tables.
"""

__all__ = ["session"]
