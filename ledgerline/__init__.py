"""ledgerline: revenue-operations analytics on Spark.

The package cleans CRM, marketing, billing, product-usage and support tables,
joins them around the customer account and computes account health,
recurring-revenue movements, lead funnels, campaign attribution, change
history, data-quality checks and portfolio reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans the work and it runs unchanged from a laptop to a cluster.

Layout:

* ``sources``   -- declared raw schemas, readers (Parquet, CSV, JDBC) and sinks
* ``functions`` -- Column-level helpers: text cleaning and rule classifiers
* ``operators`` -- reusable relational operators: de-duplication, ranking,
  staging cleaners, roll-ups, change history and data-quality checks
* ``plans``     -- composed models: account health and dimension, revenue,
  attribution and funnel, calendar, reports, quality runs
* ``streaming`` -- Structured Streaming ingestion of product events
* ``jobs``      -- entry points taking ``(spark, source_dir)``
"""

from ledgerline.config import RunConfig

__all__ = ["RunConfig"]
