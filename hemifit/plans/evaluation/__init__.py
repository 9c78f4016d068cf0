"""Error metrics and residual diagnostics for evaluation runs."""
