"""Sources: landed Parquet tables and raw text files."""
