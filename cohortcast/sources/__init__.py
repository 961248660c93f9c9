"""Readers and writers: Parquet tables, headered CSV folders and stored HTML stat pages."""
