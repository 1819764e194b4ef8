"""Readers and writers: CSV deliveries, landed JSON Lines, Parquet folders and the catalog."""
