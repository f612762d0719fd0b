"""Writers for bronze and mart tables (Parquet folders)."""
