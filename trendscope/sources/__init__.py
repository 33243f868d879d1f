"""Reading and writing trend data: CSV files, Parquet tables, scratch folders, versions."""
