"""shopsignal: customer analytics and churn modelling for e-commerce data on Spark.

The package turns raw shop exports (shoppers, purchases, browsing sessions,
product interactions and a product catalog) into audited, cleaned tables, one
feature row per shopper, churn labels, exploratory summaries, churn models and
search-index documents. Every job is a DataFrame plan, so Spark can push
filters into the scans, aggregate partially before each shuffle and scale
the same code from a laptop to a cluster.

Layout:

- ``schemas``: declared schemas of the input and derived tables.
- ``sources``: table loading, CSV ingest/export, search documents and bulk load.
- ``functions``: column expressions (exact rounding, day counts, seeded draws).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, roll-ups,
  profiling, checks, sampling, fault injection, segments).
- ``ml``: pyspark.ml stages and metrics for the churn models.
- ``plans``: end-to-end jobs that read a folder of tables and return results.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
