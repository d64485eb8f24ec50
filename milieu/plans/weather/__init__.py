"""Jobs that build the weather tables and reports."""
