"""Sources and sinks: Parquet tables, CSV files and delivered CSV lines."""
