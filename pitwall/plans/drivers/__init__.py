"""Jobs that build driver history features, training tables and career reports."""
