"""Fitting, applying and inverting scalers."""
