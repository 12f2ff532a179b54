"""Silver layer: cleaned, typed and filtered versions of the four sources."""
