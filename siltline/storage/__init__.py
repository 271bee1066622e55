"""Storage layer: Parquet tables on any Hadoop file system, and their catalog registration."""
