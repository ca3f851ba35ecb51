"""Geospatial analyses of station and vehicle locations."""
