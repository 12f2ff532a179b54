"""Municipality-level models: score regression and clustering."""
