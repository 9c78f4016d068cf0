"""Readers and writers for input tables, array files, result files and output tables."""
