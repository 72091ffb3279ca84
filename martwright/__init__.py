"""Build and maintain a clean data warehouse from messy relational exports with PySpark."""

__version__ = "0.1.0"
