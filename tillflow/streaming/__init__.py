"""Fault-tolerant streaming writes to Parquet tables with exactly-once semantics."""
