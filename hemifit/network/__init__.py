"""Fully connected regression networks: checkpoints, scoring and data-parallel training."""
