"""Data sources and storage: feeds, input tables, the raw table and the catalog."""
