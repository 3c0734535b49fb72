"""Build, maintain, reshape and check analytical tables with PySpark."""

__version__ = "0.1.0"
