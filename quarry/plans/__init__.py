"""Whole jobs over named tables. Each takes a session and the folder holding the tables
(one Parquet file per table) and returns the job's result as a DataFrame."""
