"""Hyperparameter tuning studies: storage, search, pruning and trial reports."""
