"""Readers and writers: parquet tables, the inbound CSV feed, CSV export."""
