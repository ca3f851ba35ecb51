"""Ingest, store and analyse bike-share station feeds with Apache Spark."""

__version__ = "0.1.0"
