"""Output sinks: partitioned Parquet tables and their update signals."""
