"""Ingest, validate, repair and store daily price bars from quote service responses and raw price files."""
