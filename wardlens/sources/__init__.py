"""Readers and writers: CSV deliveries, Parquet tables, databases and scratch space."""
