"""Measured and predicted responses as 3-D points."""
