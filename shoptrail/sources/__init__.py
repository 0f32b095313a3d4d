"""Readers and writers for raw lines and objects, Parquet tables, the catalog and stored results."""
