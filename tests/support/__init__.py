"""Shared test helpers for small DataFrames, edge-case tables, SQL result comparison and query plan inspection."""
