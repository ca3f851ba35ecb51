"""Models trained on historical readings: forecasts, fill profiles, clustering and imputation."""
