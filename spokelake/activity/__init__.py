"""Time-series analyses of station activity: flows, state intervals, versions and anomalies."""
