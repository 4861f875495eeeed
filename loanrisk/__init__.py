"""Credit-risk analytics for consumer loan portfolios, on Apache Spark."""

__version__ = "0.1.0"
