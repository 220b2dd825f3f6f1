"""Batch reports. Each takes stored or derived tables and returns a DataFrame without writing any table."""
