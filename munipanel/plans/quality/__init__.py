"""Data quality reports on raw sources, rows dropped during cleaning, and stored tables."""
