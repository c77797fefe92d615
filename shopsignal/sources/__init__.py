"""Readers and writers: Parquet tables, CSV ingest/export and search documents."""
