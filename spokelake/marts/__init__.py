"""The staging layer, the five marts and the dashboard reports built on the same measures."""
