"""pyspark.ml stages, model builders and metrics for the churn models."""
