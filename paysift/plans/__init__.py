"""End-to-end jobs and queries: each reads the input tables from a folder and returns a DataFrame."""
