"""Readers and writers: text files, Parquet tables, changelogs and shared scratch space."""
