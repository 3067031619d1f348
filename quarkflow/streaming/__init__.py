"""Structured Streaming jobs: CSV file ingest, event scoring, per-run class counts and
running confusion counts."""
