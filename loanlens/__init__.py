"""Consumer-credit risk analytics on Spark: from raw lending tables to approval policies."""

__version__ = "0.1.0"
