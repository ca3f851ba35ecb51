"""Validation and flattening of feed documents into readings."""
