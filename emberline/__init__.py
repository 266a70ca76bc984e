"""Analytics and invocation prediction for serverless-function traces, on Apache Spark."""

__version__ = "0.1.0"
