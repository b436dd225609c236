"""Sinks that write job output to Parquet tables or a relational database."""
