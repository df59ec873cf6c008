"""Build one feature row per member and year from the seven source extracts."""
