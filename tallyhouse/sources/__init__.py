"""Data sources and sinks: CSV directories, Parquet tables, the warehouse and relational databases."""
