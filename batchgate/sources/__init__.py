"""I/O for Parquet tables, the versioned store, and CSV batch folders."""
