"""Readers and writers: Parquet tables, CSV and text exports, logs and model tables."""
