"""Readers and writers: typed CSV, the label-partitioned Parquet table, JSON metric
records, CSV reports and saved models."""
