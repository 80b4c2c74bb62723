"""Jobs to inspect, validate, repair and load delivered export files."""
