"""Data quality checks for the stored history and for feed health."""
