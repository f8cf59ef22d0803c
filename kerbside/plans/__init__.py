"""Jobs: each reads the domain tables from a data folder and returns a DataFrame."""
