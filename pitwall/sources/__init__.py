"""Data I/O: declared schemas, the archive, CSV files and table storage."""
