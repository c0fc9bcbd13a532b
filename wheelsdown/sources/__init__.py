"""I/O for CSV exports, Parquet tables, reports and the shared working folder."""
