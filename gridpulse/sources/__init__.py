"""Readers and writers: project tables, landing files, CSV, GeoJSON, keyed merges and JDBC."""
