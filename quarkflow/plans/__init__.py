"""Table-level jobs, each taking (spark, tables_dir) or explicit paths and returning
DataFrames."""
