"""Structured Streaming and incremental versions of the feature and payment-mix jobs."""
