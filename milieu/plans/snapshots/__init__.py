"""Tables and reports built from the API responses for each poll and requested city."""
