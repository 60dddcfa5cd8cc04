"""Sources of rows (Parquet extracts, JDBC) and the warehouse tables they land in."""
