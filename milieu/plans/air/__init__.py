"""Jobs that build and report on the air quality tables."""
