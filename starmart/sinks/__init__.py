"""Writers: Parquet tables with atomic commits, load patterns and scratch storage."""
