"""Bronze layer: validate landed CSV files and write their records unchanged to Parquet."""
