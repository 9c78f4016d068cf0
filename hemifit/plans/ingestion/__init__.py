"""Ingestion of source files and matrices into tables."""
