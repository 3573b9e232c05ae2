"""Sales analytics for a cycle retailer, built on Spark DataFrames.

The package turns the raw feeds of a retailer (order lines, return lines and
the customer, product and territory lookups of a snowflake schema) into data
quality audits, period KPIs, revenue trends, customer segments, product life
cycles, add-on (accessory) reports and country and return-rate reports.

Layout:

- ``sources``: declared schemas, table loading, delimited lookup files, table
  sinks and the shared work folder.
- ``functions``: reusable Column expressions (money, exact ratios, bands,
  periods).
- ``operators``: the analyses, pure functions from a :class:`SalesModel` to a
  DataFrame.
- ``plans``: batch jobs that write tables, and one entry point per report
  taking ``(spark, tables_dir)``.
- ``streaming``: restartable Structured Streaming ingest and monthly KPIs.
"""

from pedalytics.sources.tables import SalesModel, load_model

__all__ = ["SalesModel", "load_model"]
