"""Jobs: each reads a folder of Parquet tables and returns (or publishes) a result."""
