"""Structured Streaming jobs: the cell-hour rollup of arriving daily files live alerts and live risk scores."""
