"""airshed: daily air-quality reporting on Apache Spark.

Station readings become daily city aggregates, which are enriched with the
renewable-energy share and logged weather, given rolling KPIs and an AQI
category, and written out as tables.  Every job is a lazy DataFrame plan;
the modules are:

- ``airshed.sources``: reading the input tables, the weather HTTP source.
- ``airshed.functions``: column expressions (dates, rounding, AQI bands,
  distances, repeatable noise, city lists).
- ``airshed.operators``: DataFrame -> DataFrame building blocks.
- ``airshed.plans``: whole jobs that compose operators and write results.
- ``airshed.streaming``: Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
