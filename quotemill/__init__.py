"""A daily coin-price warehouse on PySpark: load, model, check, train and monitor."""

__version__ = "0.1.0"
