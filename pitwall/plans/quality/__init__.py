"""Data profiling and data quality jobs."""
