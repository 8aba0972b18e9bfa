"""Versioned Parquet tables and Spark jobs for merges, data layout, backups and maintenance."""
