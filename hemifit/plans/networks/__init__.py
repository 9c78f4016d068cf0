"""Validation, storage and inference for saved networks."""
