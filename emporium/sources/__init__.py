"""Sources and sinks: raw Parquet tables, CSV exports and the run-folder warehouse."""
