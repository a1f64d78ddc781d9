"""Table sources and sinks: Parquet tables, staging, CSV hand-off, JDBC and the versioned warehouse store."""
