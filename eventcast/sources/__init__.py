"""Reading and writing: Parquet tables, CSV extracts and runs, JDBC, the sweep log, shared work folders."""
