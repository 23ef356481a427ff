"""Market, price, returns, forum and housing analytics as PySpark jobs."""

__version__ = "0.1.0"
