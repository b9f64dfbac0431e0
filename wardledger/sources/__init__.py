"""Data sources and sinks: Parquet tables, databases, CSV files, SQL files and site APIs."""
