"""Query functions: each reads whole tables from a data folder and returns a DataFrame."""
