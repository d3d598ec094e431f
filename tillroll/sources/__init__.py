"""Sources (Parquet tables, landing text) and sinks (text reports)."""
