"""Match a film catalogue with a ratings feed on Spark and report on the result."""

__version__ = "0.1.0"
