"""Table readers and writers (parquet and JDBC), schema checks and JSON export."""
