"""Data sources: tables, CSV and Parquet landing files, workbooks and the inventory database."""
