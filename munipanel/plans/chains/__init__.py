"""Entry points that run several jobs in order."""
