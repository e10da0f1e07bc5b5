"""Data sources and sinks: Parquet tables, sensor file directories, databases and job outputs."""
