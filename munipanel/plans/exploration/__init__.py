"""Distributions, rankings and trends of each source and of the panel."""
