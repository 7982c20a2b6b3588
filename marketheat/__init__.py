"""PySpark engine for scoring, clustering and forecasting regional housing markets."""

__version__ = "0.1.0"
