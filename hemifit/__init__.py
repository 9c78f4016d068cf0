"""Regression modelling of directional measurements on Apache Spark."""

__version__ = "0.1.0"
