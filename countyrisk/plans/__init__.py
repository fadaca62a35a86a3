"""Jobs that read a folder of stored tables and return a DataFrame, plus
DuckDB statements of what the batch jobs return."""
