"""Jobs that ingest raw feed files and landed responses into typed tables."""
