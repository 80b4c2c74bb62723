"""Channel rankings, metrics and entity resolution across channel titles."""
