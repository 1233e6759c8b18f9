"""Readers and writers for data files, JSON reports, catalog tables and incremental batch datasets."""
