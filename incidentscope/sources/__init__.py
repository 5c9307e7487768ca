"""Reading and writing: Parquet tables, raw submission files, CSV reports."""
