"""Generic DataFrame operators with no racing-specific logic."""
