"""Structured Streaming versions of the ingest, cleaning, reporting and
scoring jobs, for feeds that arrive over time."""
