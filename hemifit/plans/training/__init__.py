"""Gradients, training runs and comparisons of training configurations."""
