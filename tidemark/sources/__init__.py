"""Readers of the service tables, payload folders, series CSVs and source URLs."""
