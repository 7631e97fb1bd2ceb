"""Incremental table maintenance for late-arriving rows, corrections and new extracts."""
