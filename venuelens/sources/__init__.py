"""Readers and writers for tables, raw JSON and CSV files, geo-XML and model parameters."""
