"""The Parquet tables that jobs write to."""
