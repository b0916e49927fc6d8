"""Jobs that build constructor history features, training tables and form features."""
