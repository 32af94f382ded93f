"""I/O for Parquet tables, landing zone files, databases and scratch storage."""
