"""Shuffling, splitting and preparing rows for training."""
