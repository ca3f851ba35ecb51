"""Column expressions shared by the jobs: UTC times, distances, JSON types and availability."""
