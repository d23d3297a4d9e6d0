"""Column-level building blocks: time parsing, CSV and JSON line parsing, statistics."""
