"""Hyperparameter selection, trial pruning and search analysis."""
