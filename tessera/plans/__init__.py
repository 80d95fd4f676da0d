"""Named reports and end-to-end jobs: each reads the tables and returns a DataFrame."""
