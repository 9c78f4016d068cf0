"""Data profiling for the measurements and feature matrices."""
