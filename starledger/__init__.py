"""A dimensional warehouse for an investment platform, built and validated with PySpark."""

__version__ = "0.1.0"
