"""Data quality tests for the marts, and pre-load validation of raw tables."""
