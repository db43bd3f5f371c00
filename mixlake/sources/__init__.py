"""Data I/O: source schemas, the landing area, Parquet tables and per-layer table naming."""
