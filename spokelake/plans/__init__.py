"""End-to-end batch jobs: ingestion, the warehouse build and backfills."""
