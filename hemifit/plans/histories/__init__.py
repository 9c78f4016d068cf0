"""Per-epoch training histories of trials."""
