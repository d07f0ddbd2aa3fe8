"""Beatbook: Spark ingestion, analytics, streaming monitoring and ML for police incident reports."""

__version__ = "0.2.0"
