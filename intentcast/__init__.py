"""Purchase-intent analytics on Spark: predict orders from e-commerce clickstream data."""

__version__ = "0.1.0"
