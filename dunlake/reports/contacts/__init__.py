"""Reports on collection contacts and their outcomes."""
