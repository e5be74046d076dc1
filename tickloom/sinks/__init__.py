"""Output sinks: versioned Parquet tables and tab-separated reports."""
