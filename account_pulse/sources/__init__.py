"""Data I/O: explicit schemas, Parquet, CSV and JSON support, and the shared working directory."""
