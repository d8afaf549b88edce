"""Read-only reports. Each takes the tables of a release or an export and returns a DataFrame."""
